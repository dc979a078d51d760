"""Remove passages that are exact or near duplicates of text in an earlier document.

Documents are joined on short seeds. The seeds shared by two documents are chained, and each chain
is aligned word by word, as in DNA read mapping (Li, Bioinformatics 2018). Occurrences of a seed
with identical context are deduplicated to the first, and every occurrence is matched with each
remaining earlier one, so a million copies of a text yield a million matches rather than all pairs.

A hot seed, one with many distinct contexts, is matched with its first occurrence, which resolves
most duplicates. Where it is not removed, all earlier occurrences are searched for a passage
around it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from pacegate.llm import chaining, crowds, seeds
from pacegate.llm.batches import (
    changes,
    flatten_strings,
    argsort_by_columns,
    concat_ranges,
    split_batches_by_size,
)
from pacegate.llm.holders import find_candidate_occurrences
from pacegate.llm.rows import bitmap_filter, select_texts
from pacegate.llm.seeds import BATCH_BYTES, SeedConfig, find_word_offsets, hash_words
from pacegate.llm.tasks import Batches, map_batches, map_cogroups
from pacegate.session import overridden
from pacegate.storage.files import temporary_folder
from pacegate.storage.tables import stored

# Target text size of a document partition; a task loads one partition at a time.
PART_BYTES = 1 << 22

# Arrow buffers are off-heap and released late, so partitions are transferred in small batches.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES}

# Minimum words of alignment context on either side of a chain. Excerpt boundaries are rounded
# to multiples of this value, so that chains over the same passage share an excerpt.
MARGIN = crowds.CONTEXT_WORDS

# Target number of hot seed occurrences per block; a task loads at most two blocks at a time.
HOLDERS_PER_BLOCK = 30_000

# Blocks are searched in rounds. Each round's shuffle budget is twice the corpus size, at least this.
MIN_TURN_BYTES = 1 << 28

# Target input size of a search task, which processes one comparison group at a time.
SEARCH_TASK_BYTES = 1 << 25

_PAIR_FIELDS = [("doc_id", pa.int64()), ("source_id", pa.int64())]
_EXTENT_FIELDS = [
    (name, pa.int32()) for name in ("start", "end", "source_start", "source_end")
]
_CHAIN_SCHEMA = pa.schema(
    [*_PAIR_FIELDS, *_EXTENT_FIELDS, ("anchors", pa.list_(pa.list_(pa.int32())))]
)
_EXCERPT_SCHEMA = (
    "part INT, source_id BIGINT, source_first INT, source_last INT, words BINARY"
)
_OCCURRENCE_COLUMNS = ["doc_id", "start", "is_open", "follows_open", "usual"]
_CONTEXT_SCHEMA = (
    "meeting BIGINT, doc_id BIGINT, start INT, is_open BOOLEAN, follows_open BOOLEAN, "
    "usual BIGINT, words BINARY"
)
_PASSAGE_SCHEMA = pa.schema(
    [*_PAIR_FIELDS, *_EXTENT_FIELDS, ("similarity", pa.float64())]
)


@dataclass(frozen=True)
class PassageRules:
    """Thresholds and search parameters for duplicate passage detection.

    A passage needs ``min_words`` matching words and a similarity (one minus edits per word) of
    ``min_similarity``. Every n-gram of ``seed_words`` words is a seed. If all occurrences of a seed
    have the same adjacent words, neighbouring seeds find the same pairs, so one such seed per
    ``seed_window`` is enough to link them. Each seed has two join keys: the seed alone, which finds
    edited text, and the ``min_words`` words starting at it, which is robust to common phrases.
    A seed with more than ``crowd`` contexts is hot: its occurrences are searched instead of paired.
    """

    min_words: int = 40
    min_similarity: float = 0.8
    seed_words: int = 5
    seed_window: int = 11
    gap_cost: float = 0.05
    max_gap_edits: int = 15
    crowd: int = 8

    @property
    def limits(self) -> tuple[int, float, int]:
        """The passage thresholds passed to ``chaining.align``."""
        return self.min_words, self.min_similarity, self.max_gap_edits


def _partition_id(id_col: str, seeding: SeedConfig) -> Column:
    return pmod(xxhash64(id_col), lit(seeding.n_parts)).cast("int")


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def _merge_seeds_into_anchors(
    target: np.ndarray, source: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping seeds; return document pairs, anchors and per-pair offsets."""
    diagonal = source["start"] - target["start"]
    order = argsort_by_columns(
        target["doc_id"], source["doc_id"], diagonal, target["start"]
    )
    target, source = target.take(order), source.take(order)
    is_new_pair = changes(target["doc_id"]) | changes(source["doc_id"])
    # Offset each diagonal into a disjoint range so that one running maximum covers all of them.
    starts = (np.cumsum(is_new_pair | changes(diagonal[order])) << 32) + target["start"]
    ends = np.maximum.accumulate(starts + target["length"])
    first_idx = np.flatnonzero(starts > np.append(0, ends[:-1]))
    lengths = np.maximum.reduceat(ends, first_idx) - starts[first_idx]
    anchors = np.column_stack(
        [target["start"][first_idx], source["start"][first_idx], lengths]
    )
    anchors = anchors[
        argsort_by_columns(np.cumsum(is_new_pair[first_idx]), *anchors.T[:2])
    ]
    pairs = np.column_stack([side["doc_id"][is_new_pair] for side in (target, source)])
    return (
        pairs,
        anchors,
        np.append(np.flatnonzero(is_new_pair[first_idx]), len(first_idx)),
    )


def _build_chain_batch(
    pairs: np.ndarray, anchors: np.ndarray, offsets: np.ndarray
) -> pa.RecordBatch:
    """Build one chain per document pair from the anchors between its offsets."""
    anchors = anchors.astype(np.int32).reshape(-1, 3)
    first = anchors[offsets[:-1]].T
    last = anchors[offsets[1:] - 1].T
    extent = first[0], last[0] + last[2], first[1], last[1] + last[2]
    triples = pa.ListArray.from_arrays(np.arange(len(anchors) + 1) * 3, anchors.ravel())
    return pa.record_batch(
        [*pairs.T, *extent, pa.ListArray.from_arrays(offsets, triples)], _CHAIN_SCHEMA
    )


def _build_chains(
    rules: PassageRules, seeding: SeedConfig, places: pa.Table, sources: pa.Table
) -> Batches:
    """Yield the chains that contain more than one seed for a partition's documents."""
    for target, source in seeds.matches(seeding, places, sources):
        pairs, anchors, offsets = _merge_seeds_into_anchors(target, source)
        has_enough_words = (
            np.add.reduceat(anchors[:, 2], offsets[:-1]) > rules.seed_words
        )
        single_idx = np.flatnonzero(has_enough_words & (np.diff(offsets) == 1))
        yield _build_chain_batch(
            pairs[single_idx],
            anchors[offsets[single_idx]],
            np.arange(len(single_idx) + 1),
        )
        pair_indices = []
        chained_anchors = []
        chain_offsets = [0]
        for pair_idx in np.flatnonzero(
            has_enough_words & (np.diff(offsets) > 1)
        ).tolist():
            pair_anchors = map(
                chaining.Anchor._make,
                anchors[offsets[pair_idx] : offsets[pair_idx + 1]].tolist(),
            )
            pair_anchors = chaining.prune_anchors(list(pair_anchors), rules.min_words)
            for chain in chaining.chain_anchors(pair_anchors, rules.gap_cost):
                if sum(anchor.length for anchor in chain) > rules.seed_words:
                    pair_indices.append(pair_idx)
                    chained_anchors += map(tuple, chain)
                    chain_offsets.append(len(chained_anchors))
        yield _build_chain_batch(
            pairs[pair_indices], np.array(chained_anchors), np.array(chain_offsets)
        )


def _iter_rows_with_words(
    rows: pa.Table, docs: pa.Table
) -> Iterator[tuple[dict, list[bytes]]]:
    """Yield each row with the lowercased words of its document."""
    text_by_id = dict(
        zip(docs["doc_id"].to_pylist(), docs["text"].cast(pa.large_binary()))
    )
    batches = rows.sort_by("doc_id").to_batches(max_chunksize=1 << 12)
    sorted_rows = (row for batch in batches for row in batch.to_pylist())
    for doc_id, doc_rows in groupby(sorted_rows, lambda row: row["doc_id"]):
        words = text_by_id[doc_id].as_py().lower().split()
        yield from ((row, words) for row in doc_rows)


def _iter_rows_with_docs(
    rows: pa.Table, id_col: str, docs: pa.Table
) -> Iterator[tuple[pa.Table, pa.RecordBatch]]:
    """Yield batches of rows with the documents they reference, both sorted by id."""
    rows = rows.sort_by(id_col)
    referenced_ids = rows[id_col].to_numpy()
    docs = docs.filter(np.isin(docs["doc_id"].to_numpy(), referenced_ids)).sort_by(
        "doc_id"
    )
    for batch in split_batches_by_size(docs.to_batches(), "text", BATCH_BYTES):
        ids = batch["doc_id"].to_numpy()
        low = np.searchsorted(referenced_ids, ids[0])
        high = np.searchsorted(referenced_ids, ids[-1], "right")
        yield rows[low:high], batch


def _extract_excerpts(docs: pa.Table, wanted: pa.Table) -> Batches:
    wanted = wanted.drop_columns("part").rename_columns({"wanted_by": "part"})
    for requests, batch in _iter_rows_with_docs(wanted, "source_id", docs):
        data, offsets = flatten_strings(batch["text"])
        starts, ends, offsets = find_word_offsets(data, offsets)
        doc_idx = np.searchsorted(
            batch["doc_id"].to_numpy(), requests["source_id"].to_numpy()
        )
        first = offsets[doc_idx] + requests["source_first"].to_numpy()
        last = (
            np.minimum(
                offsets[doc_idx] + requests["source_last"].to_numpy(),
                offsets[doc_idx + 1],
            )
            - 1
        )
        text, extents = data.tobytes(), zip(starts[first].tolist(), ends[last].tolist())
        words = pa.array([text[start:end] for start, end in extents], pa.binary())
        yield from requests.append_column("words", words).to_batches()


def _hash_words_16bit(
    texts: pa.ChunkedArray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return 16-bit word hashes for the texts at ``indices``, and each text's start offset."""
    unique_indices, inverse = np.unique(indices, return_inverse=True)
    word_hashes = [np.empty(0, np.uint16)]
    counts = [[0]]
    for batch in split_batches_by_size(
        pa.table({"text": texts.take(unique_indices)}).to_batches(), "text", BATCH_BYTES
    ):
        hashes, offsets = hash_words(batch["text"])
        word_hashes.append((hashes >> np.uint64(48)).astype(np.uint16))
        counts.append(np.diff(offsets))
    return np.concatenate(word_hashes), np.cumsum(np.concatenate(counts))[inverse]


def _prefilter_chains(
    rules: PassageRules, chains: pa.Table, docs: pa.Table, excerpts: pa.ChunkedArray
) -> np.ndarray:
    """Return a mask of the chains worth aligning. Most are chance matches of one or two phrases.

    A passage along such a chain must extend from one of its anchors, or from both combined.
    """
    anchor_lists = chains["anchors"].combine_chunks()
    start, source_start, length = (
        anchor_lists.flatten().flatten().to_numpy().reshape(-1, 3).T
    )
    chain_idx = anchor_lists.value_parent_indices().to_numpy()
    n_anchors = anchor_lists.value_lengths().to_numpy()
    is_candidate = (n_anchors > 2) | (np.bincount(chain_idx, length) >= rules.min_words)
    anchor_extents = np.column_stack(
        [start, start + length, source_start, source_start + length]
    )
    two_anchor_chains = np.flatnonzero(n_anchors == 2)
    second_idx = np.cumsum(n_anchors)[two_anchor_chains] - 1
    merged_extents = np.where(
        [True, False, True, False],
        anchor_extents[second_idx - 1],
        anchor_extents[second_idx],
    )
    chain_idx = np.append(chain_idx, two_anchor_chains)
    extents = np.vstack([anchor_extents, merged_extents])
    chain_idx, extents = (
        chain_idx[~is_candidate[chain_idx]],
        extents[~is_candidate[chain_idx]],
    )

    doc_idx = pc.index_in(chains["doc_id"], docs["doc_id"]).to_numpy()
    hashes, offsets = _hash_words_16bit(docs["text"], doc_idx[chain_idx])
    source_hashes, source_offsets = _hash_words_16bit(
        excerpts, chains["excerpt"].to_numpy()[chain_idx]
    )
    source_offsets -= chains["source_first"].to_numpy()[chain_idx]
    extents = extents + np.column_stack(
        [offsets, offsets, source_offsets, source_offsets]
    )
    is_candidate[
        chain_idx[crowds.may_extend(hashes, source_hashes, extents, rules.limits)]
    ] = True
    return is_candidate


def _align_partition(rules: PassageRules, docs: pa.Table, work: pa.Table) -> Batches:
    """Yield a partition's passages. ``work`` contains its chains and their source excerpts."""

    def excerpt_keys(rows: pa.Table) -> Iterator[tuple[int, int, int]]:
        key_cols = "source_id", "source_first", "source_last"
        return zip(*(rows[name].to_numpy().tolist() for name in key_cols))

    excerpts = work["words"]
    work = work.drop_columns("words")
    is_chain = excerpts.is_null().to_numpy()
    index_by_key = dict(
        zip(excerpt_keys(work.filter(~is_chain)), np.flatnonzero(~is_chain).tolist())
    )
    chains = work.filter(is_chain)
    chains = chains.append_column(
        "excerpt", pa.array([index_by_key[key] for key in excerpt_keys(chains)])
    )
    passages = []
    for row, words in _iter_rows_with_words(
        chains.filter(_prefilter_chains(rules, chains, docs, excerpts)), docs
    ):
        offset, source_offset = row["first"], row["source_first"]
        chain = [
            chaining.Anchor(a - offset, b - source_offset, n)
            for a, b, n in row["anchors"]
        ]
        source_words = excerpts[row["excerpt"]].as_py().lower().split()
        for hit in chaining.align(
            chain, words[offset : row["last"]], source_words, *rules.limits
        ):
            extent = hit.start + offset, hit.end + offset
            source_extent = (
                hit.source_start + source_offset,
                hit.source_end + source_offset,
            )
            passages.append(
                (
                    row["doc_id"],
                    row["source_id"],
                    *extent,
                    *source_extent,
                    hit.similarity,
                )
            )
    yield _to_record_batch(passages, _PASSAGE_SCHEMA)


def _align_chains(
    chains: DataFrame,
    corpus: DataFrame,
    rules: PassageRules,
    seeding: SeedConfig,
    output_dir: str,
) -> DataFrame:
    """Align chains into passages, shuffling each source excerpt once per partition that needs it."""

    def excerpt_bounds(prefix: str) -> list[Column]:
        start = col(f"{prefix}start")
        end = col(f"{prefix}end")
        first = greatest(start - start % MARGIN - MARGIN, lit(0))
        return [
            first.alias(f"{prefix}first"),
            (end - end % MARGIN + 2 * MARGIN).alias(f"{prefix}last"),
        ]

    partition_id = _partition_id("doc_id", seeding)
    source_cols = ["source_id", *excerpt_bounds("source_")]
    requests = chains.select(partition_id.alias("wanted_by"), *source_cols).distinct()
    requests = requests.withColumn("part", _partition_id("source_id", seeding))
    sources = bitmap_filter(
        corpus, chains.select(col("source_id").alias("doc_id")), "doc_id"
    )
    docs = bitmap_filter(corpus, chains, "doc_id")
    with temporary_folder(corpus.sparkSession) as temp_dir:
        excerpts = stored(
            map_cogroups(sources, requests, "part", _extract_excerpts, _EXCERPT_SCHEMA),
            temp_dir,
        )
        work = chains.select(
            partition_id.alias("part"),
            "doc_id",
            *excerpt_bounds(""),
            *source_cols,
            "anchors",
        )
        work = work.unionByName(excerpts, allowMissingColumns=True)
        passages = map_cogroups(
            docs, work, "part", partial(_align_partition, rules), _PASSAGE_SCHEMA
        )
        return stored(passages, output_dir)


def _attach_context(rules: PassageRules, docs: pa.Table, places: pa.Table) -> Batches:
    """Add context hashes to each occurrence as ``words``, padding past text ends with the doc id."""
    width = rules.seed_words + 2 * MARGIN
    for occurrences, batch in _iter_rows_with_docs(
        places.drop_columns("part"), "doc_id", docs
    ):
        (hashes, offsets), ids = hash_words(batch["text"]), batch["doc_id"].to_numpy()
        counts = np.diff(offsets)
        padded_offsets = offsets[:-1] + 2 * MARGIN * np.arange(len(ids))
        padded = np.repeat(ids.astype(np.uint32), counts + 2 * MARGIN)
        padded[concat_ranges(padded_offsets + MARGIN, counts)] = hashes >> np.uint64(32)
        for chunk in occurrences.to_batches(max_chunksize=BATCH_BYTES // width):
            starts = (
                padded_offsets[np.searchsorted(ids, chunk["doc_id"].to_numpy())]
                + chunk["start"].to_numpy()
            )
            contexts = (
                sliding_window_view(padded, width)[starts].view(f"S{4 * width}").ravel()
            )
            yield chunk.append_column("words", pa.array(contexts, pa.binary(4 * width)))


def _iter_comparison_groups(batches: Batches) -> Iterator[list[np.ndarray]]:
    """Yield each group's columns and context matrix. Input must be sorted by ``meeting``."""

    def split_by_group(batch: pa.RecordBatch) -> Iterator[tuple[int, list[np.ndarray]]]:
        group_ids = batch["meeting"].to_numpy()
        columns = [
            batch[name].to_numpy(zero_copy_only=False) for name in _OCCURRENCE_COLUMNS
        ]
        columns.append(
            flatten_strings(batch["words"])[0].view(np.uint32).reshape(len(batch), -1)
        )
        for low, high in pairwise([*np.flatnonzero(changes(group_ids)), len(batch)]):
            yield group_ids[low], [column[low:high] for column in columns]

    chunks = (
        chunk for batch in batches if batch.num_rows for chunk in split_by_group(batch)
    )
    for _, group_chunks in groupby(chunks, lambda chunk: chunk[0]):
        yield [
            np.concatenate(column)
            for column in zip(*(columns for _, columns in group_chunks))
        ]


def _search_comparison_groups(rules: PassageRules, batches: Batches) -> Batches:
    """Yield a single-seed chain for each passage found among that seed's occurrences."""
    for ids, starts, is_open, follows_open, usual, contexts in _iter_comparison_groups(
        batches
    ):
        chains = []
        pairs = crowds.find_passage_pairs(
            contexts, ids, is_open, follows_open, rules.limits, usual[0]
        )
        for target, source in pairs:
            seed = chaining.Anchor(
                int(starts[target]), int(starts[source]), rules.seed_words
            )
            extent = seed.start, seed.end, seed.source_start, seed.source_end
            chains.append((int(ids[target]), int(ids[source]), *extent, [seed]))
        if chains:
            yield _to_record_batch(chains, _CHAIN_SCHEMA)


def _crowded_chains(
    places: DataFrame,
    corpus: DataFrame,
    rules: PassageRules,
    seeding: SeedConfig,
    output_dir: str,
) -> DataFrame:
    """Search each hot seed's occurrences in block pairs that cover every pair of occurrences."""
    block = pmod(F.hash("doc_id", "start"), col("n_blocks"))
    other_block = (block + col("step")) % col("n_blocks")
    group_id = xxhash64("seed", least(block, other_block), greatest(block, other_block))
    replicated = stored(
        bitmap_filter(places, places.filter("is_open"), "seed")
        .withColumn("step", explode(sequence(lit(1), col("n_blocks") - 1)))
        .select(
            _partition_id("doc_id", seeding).alias("part"),
            group_id.alias("meeting"),
            *_OCCURRENCE_COLUMNS,
        ),
        output_dir,
    )
    n_bytes = replicated.count() * 4 * (rules.seed_words + 2 * MARGIN)
    n_rounds = n_bytes // max(2 * seeding.n_parts * PART_BYTES, MIN_TURN_BYTES) + 1
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(n_bytes // n_rounds // SEARCH_TASK_BYTES, 2 * parallelism)

    def run_round(round_idx: int) -> DataFrame:
        occurrences = replicated.filter(pmod("meeting", lit(n_rounds)) == round_idx)
        docs = bitmap_filter(corpus, occurrences, "doc_id")
        contexts = map_cogroups(
            docs, occurrences, "part", partial(_attach_context, rules), _CONTEXT_SCHEMA
        )
        partitioned = contexts.repartition(n_tasks, "meeting")
        ordered = partitioned.sortWithinPartitions("meeting", "doc_id", "start")
        return stored(
            map_batches(
                ordered, partial(_search_comparison_groups, rules), _CHAIN_SCHEMA
            ),
            output_dir,
        )

    return reduce(DataFrame.union, map(run_round, range(n_rounds)))


def _find_seed_chains(
    corpus: DataFrame, rules: PassageRules, seeding: SeedConfig, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return chains of shared seeds, and hot seeds, matched so far only to their first occurrence."""
    spark = corpus.sparkSession
    with temporary_folder(spark) as temp_dir:
        with temporary_folder(spark) as candidates_dir:
            candidates = stored(
                seeds.find_candidate_seeds(corpus, seeding), candidates_dir
            )
            occurrences = stored(
                seeds.find_seed_occurrences(candidates, corpus, seeding), temp_dir
            )
        sources = stored(seeds.find_sources(occurrences, seeding), temp_dir)
        chains = map_cogroups(
            occurrences,
            sources,
            "part",
            partial(_build_chains, rules, seeding),
            _CHAIN_SCHEMA,
        )
        return stored(chains, output_dir), stored(
            seeds.find_hot_seeds(occurrences, sources), output_dir
        )


def _find_passages(corpus: DataFrame, rules: PassageRules) -> DataFrame:
    spark = corpus.sparkSession
    n_bytes = corpus.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = max(
        math.ceil(n_bytes / PART_BYTES), spark.sparkContext.defaultParallelism
    )
    seeding = SeedConfig(
        rules.seed_words, rules.min_words, rules.seed_window, rules.crowd, n_partitions
    )
    partitioned = corpus.withColumn("part", _partition_id("doc_id", seeding))
    with temporary_folder(spark) as temp_dir, overridden(spark, _SMALL_BATCH_CONF):
        chains, hot_seeds = _find_seed_chains(partitioned, rules, seeding, temp_dir)
        passages = _align_chains(chains, partitioned, rules, seeding, temp_dir)
        if not hot_seeds.isEmpty():
            removals = passages.select(
                _partition_id("doc_id", seeding).alias("part"), "doc_id", "start", "end"
            )
            occurrences = stored(
                find_candidate_occurrences(
                    hot_seeds, removals, seeding, HOLDERS_PER_BLOCK
                ),
                temp_dir,
            )
            chains = _crowded_chains(occurrences, partitioned, rules, seeding, temp_dir)
            passages = passages.union(
                _align_chains(chains, partitioned, rules, seeding, temp_dir)
            )
        return stored(passages.distinct())


def _remove_passage_words(text: pa.Array, passages: pa.Array) -> pa.Array:
    """Remove the passages from each text, including each word's trailing whitespace."""
    rows = pa.record_batch({"text": text, "passages": passages})
    results = []
    for batch in split_batches_by_size([rows], "text", BATCH_BYTES):
        data, offsets = flatten_strings(batch["text"])
        starts, _, word_offsets = find_word_offsets(data, offsets)
        extents = zip(
            pairwise(offsets), pairwise(word_offsets), batch["passages"].to_pylist()
        )
        for (begin, end), (first_word, end_word), doc_passages in extents:
            text_bytes = data[begin:end]
            is_removed = np.zeros(end_word - first_word, bool)
            if doc_passages:
                for passage in doc_passages:
                    is_removed[passage["start"] : passage["end"]] = True
                sizes = np.diff(starts[first_word:end_word], prepend=begin, append=end)
                text_bytes = text_bytes[np.repeat(np.append(True, ~is_removed), sizes)]
            results.append(
                (len(is_removed), np.count_nonzero(is_removed), text_bytes.tobytes())
            )
    fields = [("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.binary())]
    return pa.array(results, pa.struct(fields))


def remove_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Remove from each document the passages that also occur in a document with a smaller id.

    Words are split on ASCII whitespace and compared after ASCII lowercasing. Returns doc_id,
    ``n_words``, ``n_removed``, the remaining ``text`` and the ``passages``, each with its start and
    end word offsets, source id and offsets, and similarity. Repeats within a document are kept.
    An edited passage needs two intact seeds, which the defaults guarantee at similarity 0.82.

    Null or empty texts have no words. Among identical texts, the smallest id keeps its copy. Long
    texts are not truncated, ids are handled by ``deduplicate_by_id``, other columns are ignored,
    and empty input returns no rows.
    """
    corpus = select_texts(docs)
    passage = struct(
        "start", "end", "source_id", "source_start", "source_end", "similarity"
    )
    per_doc = _find_passages(corpus, rules).groupBy("doc_id")
    doc_passages = per_doc.agg(collect_list(passage).alias("passages"))
    passages = sort_array(coalesce("passages", array()))
    remove_udf = arrow_udf(
        _remove_passage_words, "n_words BIGINT, n_removed BIGINT, text BINARY"
    )
    return (
        corpus.join(doc_passages.hint("merge"), "doc_id", "left")
        .select(
            "doc_id",
            passages.alias("passages"),
            remove_udf("text", passages).alias("cut"),
        )
        .select(
            "doc_id",
            "cut.n_words",
            "cut.n_removed",
            col("cut.text").cast("string").alias("text"),
            "passages",
        )
    )
