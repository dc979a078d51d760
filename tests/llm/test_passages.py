from itertools import combinations, pairwise
from math import inf
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from pacegate.llm import batches, blocks, chaining, crowds, seeds
from pacegate.llm.passages import (
    PassageRules,
    _align_partition,
    _crowded_chains,
    remove_repeated_passages,
)
from pacegate.llm.queries import repeated_passage_report
from pacegate.llm.rows import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    lower,
    assign_ids,
    generate_words,
    read_texts,
    generate_text,
    words,
)

ANCHORS = st.builds(
    chaining.Anchor, st.integers(0, 60), st.integers(0, 60), st.integers(1, 9)
)


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def apply_random_edits(rng, passage, n_edits):
    edited = list(passage)
    for _ in range(n_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + 1] = rng.choice([[], ["new"], ["new", edited[pos]]])
    return edited


def replace_words(passage, positions):
    return ["new" if k in positions else word for k, word in enumerate(passage)]


def pad_with_random_words(rng, passages):
    return dict(
        enumerate(
            " ".join(generate_words(rng, 30) + passage + generate_words(rng, 30))
            for passage in passages
        )
    )


def has_matching_passage(a, b):
    """Return whether any span meets the match thresholds, assuming the texts differ only by substitutions."""
    matches = [x == y for x, y in zip(a, b)]
    spans = (
        matches[start:end] for start, end in combinations(range(len(matches) + 1), 2)
    )
    return any(sum(span) >= 40 and sum(span) / len(span) >= 0.8 for span in spans)


def assert_passages_are_valid(actual, texts):
    for i, row in actual.items():
        doc_words, removed = words(texts[i]), set()
        for passage in row.passages:
            a = words(lower(texts[i]))[passage.start : passage.end]
            b = words(lower(texts[passage.source_id]))[
                passage.source_start : passage.source_end
            ]
            assert (
                passage.source_id < i
                and min(len(a), len(b)) >= 40
                and passage.similarity >= 0.8
            )
            if a != b and len(a) < 300:
                assert (
                    1 - levenshtein(a, b) / max(len(a), len(b))
                    >= passage.similarity - 1e-9
                )
            removed.update(range(passage.start, passage.end))
        assert words(row.text) == [
            word for k, word in enumerate(doc_words) if k not in removed
        ]
        assert (row.n_words, row.n_removed) == (len(doc_words), len(removed))
        assert removed or row.text == (texts[i] or "")


def assert_exact_repeats_are_found(actual, texts):
    seen = set()
    for i in sorted(texts):
        doc_words = words(lower(texts[i]))
        removed = {
            k
            for passage in actual[i].passages
            for k in range(passage.start, passage.end)
        }
        window_hashes = [
            hash(tuple(doc_words[k : k + 50])) for k in range(len(doc_words) - 49)
        ]
        assert all(
            len(removed.intersection(range(k, k + 50))) >= 40
            for k, window_hash in enumerate(window_hashes)
            if window_hash in seen
        )
        seen.update(window_hashes)


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=12), st.text("abc", max_size=12), st.integers(0, 12))
def test_wavefront_edit_distance_matches_levenshtein(a, b, limit):
    distance = levenshtein(a, b)
    assert chaining.edit_distance(a, b, limit) == (
        distance if distance <= limit else inf
    )


@settings(deadline=None, database=None)
@given(st.sets(ANCHORS, max_size=40))
def test_pruning_preserves_coverage_and_drops_redundant_long_anchors(anchors):
    def get_coverage(subset):
        return {
            k
            for anchor in subset
            if anchor.length >= 5
            for k in range(anchor.start, anchor.end)
        }

    retained = set(chaining.prune_anchors(sorted(anchors), 5))
    assert retained <= anchors and get_coverage(retained) == get_coverage(anchors)
    assert all(
        get_coverage(retained).issuperset(range(a.start, a.end))
        for a in anchors - retained
    )
    assert all(
        get_coverage(retained - {anchor}) < get_coverage(retained)
        for anchor in retained
        if anchor.length >= 5
    )


@settings(deadline=None, database=None)
@given(st.sets(ANCHORS, min_size=1, max_size=9))
def test_first_chain_is_highest_scoring_collinear_chain(anchors):
    def score(chain):
        gaps = [
            (b.start - a.end, b.source_start - a.source_end) for a, b in pairwise(chain)
        ]
        if any(min(gap) < 0 for gap in gaps):
            return -inf
        return sum(anchor.length for anchor in chain) - 0.125 * sum(map(sum, gaps))

    sorted_anchors = sorted(anchors)
    chains = list(chaining.chain_anchors(sorted_anchors, 0.125))
    candidates = [
        chain
        for size in range(len(sorted_anchors))
        for chain in combinations(sorted_anchors, size + 1)
    ]
    assert score(chains[0]) == max(map(score, candidates))
    assert sorted(sum(chains, [])) == sorted_anchors


def test_removes_only_repeated_passage_and_preserves_whitespace(spark):
    passage = generate_text(Random(1), 60)
    texts = {
        1: f"First. {passage} end",
        2: f" Own\tstart\n{passage.replace('ka', 'KA')}\n\nown  end\n",
    }
    actual = collect_by_id(remove_repeated_passages(documents(spark, texts)))
    assert actual[1].text == texts[1] and actual[2].text == " Own\tstart\nown  end\n"
    assert actual[2].passages == [(2, 62, 1, 1, 61, 1.0)]


@pytest.mark.parametrize(("n_edits", "recall"), [(0, 1), (5, 1), (10, 0.97), (15, 0.9)])
def test_detects_edited_passages_and_preserves_unique_text(spark, n_edits, recall):
    rng = Random(n_edits)
    originals = [generate_words(rng, 100) for _ in range(100)]
    passages = [
        *originals,
        *(apply_random_edits(rng, passage, n_edits) for passage in originals),
    ]
    texts = dict(
        enumerate(
            " ".join(generate_words(rng, 70) + passage + generate_words(rng, 70))
            for passage in passages
        )
    )
    actual = collect_by_id(remove_repeated_passages(documents(spark, texts)))
    assert_passages_are_valid(actual, texts)
    assert sum(actual[i].n_removed >= 40 for i in range(100, 200)) >= 100 * recall
    assert not any(actual[i].n_removed for i in range(100))


def test_detects_exact_repeats_regardless_of_first_seed_occurrence(spark, as_if_large):
    rng = Random(4)
    passage = generate_words(rng, 50)
    moved_passage = generate_words(rng, 120)
    frequent_text = generate_text(rng, 55)
    fragments = [
        " ".join(
            generate_words(rng, 15) + passage[k : k + 20] + generate_words(rng, 15)
        )
        for k in range(31)
    ]
    long_text = generate_text(rng, 60_000)
    texts = assign_ids(
        [
            *fragments,
            *[
                " ".join(
                    generate_words(rng, 30) + passage + generate_words(rng, 9) + passage
                )
                for _ in range(2)
            ],
            " ".join(moved_passage),
            " ".join(moved_passage[60:] + generate_words(rng, 30) + moved_passage[:60]),
            " ".join(
                word if k % 3 else "other" for k, word in enumerate(moved_passage)
            ),
            *[f"{generate_text(rng, k)} {frequent_text}" for k in range(60)],
            *EDGE_CASE_TEXTS * 2,
            long_text,
            long_text,
        ]
    )
    actual = collect_by_id(remove_repeated_passages(documents(spark, texts)))
    assert_passages_are_valid(actual, texts)
    assert_exact_repeats_are_found(actual, texts)
    assert actual[max(texts)].text == ""


def test_short_edited_passage_detection_matches_brute_force(spark):
    rng, passages = Random(5), []
    cases = [(60, range(step - 1, 60, step)) for step in (6, 7, 8, 10)] * 25
    for n_words, n_edits in [
        (50, 5),
        (50, 8),
        (50, 10),
        (50, 12),
        (55, 11),
        (60, 12),
    ] * 25:
        cases.append((n_words, rng.sample(range(n_words), n_edits)))
    for n_words, positions in cases:
        passage = generate_words(rng, n_words)
        passages += [passage, replace_words(passage, positions)]
    texts = pad_with_random_words(rng, passages)
    actual = collect_by_id(remove_repeated_passages(documents(spark, texts)))
    assert_passages_are_valid(actual, texts)
    assert {i for i, row in actual.items() if row.n_removed} == {
        i
        for i in texts
        if i % 2 and has_matching_passage(words(texts[i - 1]), words(texts[i]))
    }


@pytest.mark.parametrize(("n_passages", "n_quotations"), [(50, 1), (5, 40)])
def test_detects_edited_copy_despite_earlier_partial_matches(
    spark, monkeypatch, n_passages, n_quotations
):
    monkeypatch.setattr("pacegate.llm.passages.HOLDERS_PER_BLOCK", 12)
    rng, passages, copy_ids = Random(6), [], []
    for _ in range(n_passages):
        passage = generate_words(rng, 60)
        passages += [
            *[passage[:38], passage[-38:]] * n_quotations,
            passage,
            replace_words(passage, [30]),
        ]
        copy_ids.append(len(passages) - 1)
    texts = pad_with_random_words(rng, passages)
    actual = collect_by_id(remove_repeated_passages(documents(spark, texts)))
    assert_passages_are_valid(actual, texts)
    for i in copy_ids:
        assert any(
            p.source_id == i - 1 and p.start <= 30 < 90 <= p.end
            for p in actual[i].passages
        )


@pytest.mark.parametrize("n_stock", [5, 20, 34])
def test_frequent_seed_search_matches_all_pairs_alignment(n_stock):
    rng = np.random.default_rng(8)
    limits = (40, 0.8, 15)
    seed = chaining.Anchor(64, 64, 5)
    rows = rng.integers(300, size=(60, 133), dtype=np.uint32)
    for i in range(30, 60):
        copied_words = rows[rng.integers(i), 40:64][rng.random(24) < 0.85]
        rows[i, 64 - len(copied_words) : 64] = copied_words
        rows[i, 69:95] = np.where(rng.random(26) < 0.9, rows[0, 69:95], rows[i, 69:95])
    rows[:, 64 : 64 + n_stock] = rows[0, 64 : 64 + n_stock]
    expected = {
        (i, k)
        for k, i in combinations(range(60), 2)
        if any(chaining.align([seed], rows[i].tolist(), rows[k].tolist(), *limits))
    }
    full_mask = np.ones(60, bool)
    actual = set(
        crowds.find_passage_pairs(rows, np.arange(60), full_mask, ~full_mask, limits)
    )
    assert (
        expected and actual <= expected and dict(actual).keys() == dict(expected).keys()
    )


@pytest.mark.parametrize("crowd", [1, PassageRules.crowd])
def test_detects_single_exact_repeat_despite_earlier_partial_matches(spark, crowd):
    rng, passages = Random(7), []
    for n_words in [40, 45, 50, 51, 55] * 30:
        passage = generate_words(rng, n_words)
        passages += [passage[:38], passage[-38:], passage, passage]
    texts = pad_with_random_words(rng, passages)
    actual = collect_by_id(
        remove_repeated_passages(documents(spark, texts), PassageRules(crowd=crowd))
    )
    assert_passages_are_valid(actual, texts)
    assert [
        i for i in range(3, len(passages), 4) if actual[i].n_removed < len(passages[i])
    ] == []


def test_shuffle_bytes_per_seed_are_bounded(spark):
    def get_shuffle_bytes():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    rng, n_texts, n_words = Random(9), 200, 1000
    docs = documents(
        spark, assign_ids([generate_text(rng, n_words) for _ in range(n_texts)])
    )
    docs = docs.repartition(spark.sparkContext.defaultParallelism).localCheckpoint()
    baseline_bytes = get_shuffle_bytes()
    shuffle_totals = []
    original_write = DataFrameWriter.parquet

    def write_and_record_shuffle(*args, **kwargs):
        original_write(*args, **kwargs)
        shuffle_totals.append(get_shuffle_bytes())

    with patch.object(DataFrameWriter, "parquet", write_and_record_shuffle):
        assert remove_repeated_passages(docs).filter("n_removed = 0").count() == n_texts
    assert 0 < np.diff([baseline_bytes, *shuffle_totals]).max() < 16 * n_texts * n_words


def test_frequent_seed_search_is_independent_of_batch_and_partition_size(
    spark, monkeypatch
):
    rng = Random(10)
    passage = generate_words(rng, 60)
    passages = [
        *[passage[:38], passage[-38:]] * 12,
        passage,
        replace_words(passage, [30]),
    ]
    docs = documents(spark, pad_with_random_words(rng, passages))
    expected = collect_by_id(remove_repeated_passages(docs))

    monkeypatch.setattr("pacegate.llm.passages.PART_BYTES", 1000)
    monkeypatch.setattr("pacegate.llm.passages.MIN_TURN_BYTES", 50_000)
    assert collect_by_id(remove_repeated_passages(docs)) == expected
    assert expected[len(passages) - 1].n_removed >= 60


def test_frequent_seed_filtering_is_independent_of_batch_size(monkeypatch):
    rng = np.random.default_rng(11)
    hashes = np.append(rng.integers(300, size=600), np.zeros(400, int))
    contexts = np.where(rng.random(1000) < 0.1, rng.integers(3, size=1000), 1)
    records = blocks.records(
        seeds._SEED_DTYPE, hashes, contexts, rng.integers(4, size=1000)
    )
    expected = [
        (partition, seed)
        for partition, seed in sorted(set(records[["part", "seed"]].tolist()))
        if len(group := contexts[hashes == seed]) > 1
        and (group.min() == 0 or group.min() < group.max())
    ]
    for batch_size in (1000, 50):
        monkeypatch.setattr(seeds, "SEEDS_PER_STEP", batch_size)
        serialized = (
            blocks.serialize_blocks(chunk, np.zeros(50, int))
            for chunk in np.split(records, 20)
        )
        (candidates,) = seeds._filter_candidate_seeds(serialized)
        assert expected == [
            (partition, seed)
            for k, partition in enumerate(candidates["part"].to_pylist())
            for seed in blocks.deserialize_blocks(
                candidates.slice(k, 1), np.dtype("u8")
            ).tolist()
        ]


def test_spurious_matches_are_pruned_before_alignment():
    rng, docs, candidates = Random(12), [], []
    for i, n_shared in enumerate([6] * 49 + [60]):
        shared = generate_words(rng, n_shared)
        target, source = pad_with_random_words(
            rng, [replace_words(shared, [6, 20, 40]), shared]
        ).values()
        docs.append({"doc_id": 100 + i, "text": target})
        excerpt = {"source_id": i, "source_first": 0, "source_last": 128}
        chain = {"doc_id": 100 + i, "first": 0, "last": 128, "anchors": [[30, 30, 6]]}
        candidates.append(excerpt | chain | {"words": None})
        candidates.append(excerpt | {"words": source.encode()})
    with patch.object(chaining, "align", wraps=chaining.align) as align_spy:
        (actual,) = _align_partition(
            PassageRules(), pa.Table.from_pylist(docs), pa.Table.from_pylist(candidates)
        )
    assert [tuple(row.values()) for row in actual.to_pylist()] == [
        (149, 49, 30, 90, 30, 90, 0.95)
    ]
    assert align_spy.call_count == 1


@pytest.mark.parametrize(
    "limits", [(40, 0.8, 15), (20, 0.6, 3), (150, 0.9, 15), (12, 1.0, 0)]
)
def test_extension_prefilter_has_no_false_negatives(limits):
    rng, outcomes = Random(13), set()
    for _ in range(200):
        left, core, right = (
            generate_words(rng, 120),
            generate_words(rng, 6),
            generate_words(rng, 120),
        )
        prefix, suffix = (
            apply_random_edits(rng, context, rng.choice([3, 15, 30, 60, 200]))
            for context in (left, right)
        )
        target, source = prefix + core + suffix, left + core + right
        word_ids = {word: k for k, word in enumerate(target + source)}
        encoded = (
            np.array([word_ids[word] for word in text]) for text in (target, source)
        )
        cores = np.array([[len(prefix), len(prefix) + 6, 120, 126]])
        has_alignment = any(
            chaining.align(
                [chaining.Anchor(len(prefix), 120, 6)], target, source, *limits
            )
        )
        outcomes.add((has_alignment, crowds.may_extend(*encoded, cores, limits).item()))
    assert outcomes - {(False, True)} == {(True, True), (False, False)}


@settings(deadline=None, database=None)
@given(st.randoms(), st.integers(0, 25), st.sampled_from([0, 0.5, 0.75, 0.8, 0.9, 1]))
def test_early_termination_preserves_best_extension(rng, n_edits, similarity):
    source = generate_words(Random(n_edits), 50)
    target = apply_random_edits(rng, source, n_edits)
    with patch.object(chaining, "_may_pay_off", return_value=True):
        expected = chaining._find_best_extension(target, source, similarity)
    assert chaining._find_best_extension(target, source, similarity) == expected


def test_skips_frequent_seed_search_when_only_first_occurrence_is_retained(spark):
    rng, occurrence_counts = Random(14), []
    texts = pad_with_random_words(
        rng, [["first", *generate_words(rng, 58), "last"]] * 30
    )

    def count_and_search(occurrences, *args):
        occurrence_counts.append(occurrences.filter("start BETWEEN 30 AND 85").count())
        return _crowded_chains(occurrences, *args)

    with patch("pacegate.llm.passages._crowded_chains", count_and_search):
        actual = collect_by_id(remove_repeated_passages(documents(spark, texts)))
    assert [i for i in texts if actual[i].n_removed < 60] == [0]
    assert occurrence_counts == [0]


def test_duplicate_rows_in_document_are_aligned_once_and_share_source():
    rows = np.ones((41, 133), np.uint32)
    ids = np.array([0] + [1] * 40)
    full_mask = np.ones(41, bool)
    with patch.object(chaining, "align", wraps=chaining.align) as align_spy:
        actual = sorted(
            crowds.find_passage_pairs(rows, ids, full_mask, ~full_mask, (40, 0.8, 15))
        )
    assert actual == [(i, 0) for i in range(1, 41)] and align_spy.call_count == 1


def test_grid_bounds_match_pairwise_bounds():
    rng = np.random.default_rng(15)
    limits = (40, 0.8, 15)
    rows = rng.integers(1, 50, size=(80, 133))
    for row, (n_before, n_after) in zip(rows, rng.integers(40, size=(80, 2))):
        row[64 - n_before : 69 + n_after] = 0
    probes, sources = np.arange(60, 80), np.arange(60)
    pair_bounds = crowds._compute_pair_bounds(
        rows, np.repeat(probes, 60), np.tile(sources, 20), limits
    )
    assert 0 < np.count_nonzero(pair_bounds) < len(pair_bounds)
    assert (
        crowds._compute_grid_bounds(rows, probes, sources, limits).T.ravel().tolist()
        == pair_bounds.tolist()
    )


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 2**30, -(2**63), 2**63 - 1])] * 4)))
def test_argsort_by_columns_sorts_rows_lexicographically(rows):
    order = batches.argsort_by_columns(*np.array(rows, np.int64).reshape(-1, 4).T)
    assert [rows[i] for i in order] == sorted(rows)


def test_removes_only_repeated_passages_from_sample(spark, sample):
    texts = read_texts(sample)
    actual = collect_by_id(
        remove_repeated_passages(read_table(spark, sample, "documents"))
    )
    assert_passages_are_valid(actual, texts)
    assert_exact_repeats_are_found(actual, texts)
    report = collect_by_id(repeated_passage_report(spark, sample))
    assert {i: (row.n_removed, row.source_ids) for i, row in report.items()} == {
        i: (row.n_removed, sorted({p.source_id for p in row.passages}))
        for i, row in actual.items()
    }
