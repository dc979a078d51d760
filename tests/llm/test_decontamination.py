import re
from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest

from pacegate.llm.decontamination import (
    measure_contamination,
    find_phrase_matches,
    build_postings,
)
from pacegate.llm.queries import contamination_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    lower,
    assign_ids,
    generate_words,
    read_texts,
    table,
    generate_text,
)

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def terms(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def expected_contamination(texts, items):
    item_ids_by_ngram, result = defaultdict(set), {}
    for item_id, text in items:
        tokens = terms(text)
        for start in range(max(len(tokens) - 9, bool(tokens))):
            item_ids_by_ngram[tokens[start : start + 10]].add(item_id)
    ngram_sizes = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in texts.items():
        tokens = terms(text)
        hit_positions = set()
        matched_item_ids = set()
        for size in ngram_sizes:
            for start in range(len(tokens) - size + 1):
                if item_ids := item_ids_by_ngram.get(tokens[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids
        result[doc_id] = (
            len(tokens),
            sorted(hit_positions),
            sorted(matched_item_ids - {None}),
        )
    return result


@pytest.mark.parametrize("shuffled", [False, True])
def test_contamination_matches_reference(spark, request, monkeypatch, shuffled):
    if shuffled:
        monkeypatch.setattr("pacegate.llm.rows.FILTER_WORDS", 1)
        request.getfixturevalue("as_if_large")
    rng = Random(1)
    question = generate_words(rng, 30)
    extra_words = generate_words(rng, 12)
    items = [
        *[(10, " ".join(question))] * 2,
        (9, " ".join(question[15:] + extra_words)),
        (3, "Two, WORDS!"),
        (4, "la " * 12),
        (5, "?!"),
        (6, None),
        (7, "never seen anywhere"),
        (8, " ".join(rng.choices("ab", k=25))),
        (None, "É"),
    ]
    texts = assign_ids(
        [
            *EDGE_CASE_TEXTS,
            *(
                f"{generate_text(rng, k)} {'_'.join(question[k % 20 : k % 20 + 10])}"
                for k in range(70)
            ),
            " ".join(question[:9]),
            " ".join(question[1:] + extra_words).replace("ka", "KA"),
            " ".join(rng.choices("ab", k=300)),
            f"{generate_text(rng, 40_000)} {' '.join(question)}",
        ]
    )
    actual = collect_by_id(
        measure_contamination(
            documents(spark, texts), table(spark, ITEMS_SCHEMA, items)
        )
    )
    assert {
        doc_id: row[1:4] for doc_id, row in actual.items()
    } == expected_contamination(texts, items)


def test_proximity_allows_shifted_but_not_missing_words(spark):
    texts = [
        "x rare b c d x",
        "rare b x c d",
        "b rare d c",
        "rare b c x x x d",
        "rare b c",
        "b c d b c d b c d",
    ]
    postings_df = build_postings(documents(spark, dict(enumerate(texts))))
    matches_df = find_phrase_matches(
        postings_df, table(spark, "phrase STRING", [("rare b c d",)]), slop=2
    )
    assert sorted(matches_df.select("doc_id", "first", "last", "exact").collect()) == [
        (0, 1, 4, True),
        (1, 0, 4, False),
        (2, 0, 3, False),
    ]


def test_empty_benchmark_produces_no_matches(spark):
    result_df = measure_contamination(
        documents(spark, {1: "a b"}), table(spark, ITEMS_SCHEMA, [])
    )
    assert result_df.collect() == [(1, 2, [], [], 0)]


def test_report_matches_reference_on_sample(spark, sample):
    items = read_texts(sample, "benchmark", "item_id").items()
    actual = collect_by_id(contamination_report(spark, sample))
    for doc_id, (n_words, hits, item_ids) in expected_contamination(
        read_texts(sample), items
    ).items():
        digest = sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()
        assert actual.pop(doc_id)[1:6] == (
            n_words,
            len(hits),
            len(item_ids),
            digest,
            bool(hits),
        )
    assert not actual
