"""Self-join the documents of a corpus on their seeds (short word n-grams).

There is one seed per word, so seeds are shuffled in serialized blocks. Documents are partitioned
by id and seeds by hash. Each document partition sends its seeds to their hash partitions and
receives corpus-wide results: first which seeds repeat, then which earlier documents contain them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from pacegate.llm.batches import (
    RollingHash,
    changes,
    first_occurrence_indices,
    flatten_strings,
    minimizers,
    argsort_by_columns,
    concat_ranges,
    split_batches_by_size,
)
from pacegate.llm.blocks import (
    BLOCK_SCHEMA,
    serialize_blocks,
    records,
    deserialize_blocks,
)
from pacegate.llm.crowds import CONTEXT_WORDS
from pacegate.llm.tasks import Batches, map_batches, map_cogroups, map_groups

BATCH_BYTES = 1 << 19
WORDS_PER_CHUNK = 1 << 13
OCCURRENCES_PER_CHUNK = 1 << 15
SEEDS_PER_STEP = 1 << 20
SEEDS_PER_CHUNK = 1 << 18

_HASH_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_POSITION_FIELDS = [("doc_id", "i8"), ("start", "i4")]
_HASH_DTYPE = np.dtype("u8")
_SEED_DTYPE = np.dtype([("seed", "u8"), ("sides", "u4"), ("part", "u4")])
_OCCURRENCE_FIELDS = [
    ("seed", "u8"),
    *_POSITION_FIELDS,
    ("around", "u4"),
    ("before", "u4"),
]
_OCCURRENCE_DTYPE = np.dtype(
    [*_OCCURRENCE_FIELDS, ("context", "u4"), ("has_context", "?")]
)
HOT_SEED_DTYPE = np.dtype([*_OCCURRENCE_FIELDS, ("count", "i8")])
_KEYED_OCCURRENCE_DTYPE = np.dtype(
    [("key", "u8"), *_POSITION_FIELDS, ("around", "u4"), ("length", "i4")]
)
_REPRESENTATIVE_DTYPE = np.dtype(
    [
        ("key", "u8"),
        *_POSITION_FIELDS,
        ("around", "u4"),
        ("last_id", "i8"),
        ("count", "i8"),
        ("part", "u4"),
    ]
)
_SOURCE_DTYPE = np.dtype([("key", "u8"), *_POSITION_FIELDS, ("n_crowded", "i8")])


@dataclass(frozen=True)
class SeedConfig:
    """Seed and context lengths, and join settings for a corpus with ``n_parts`` partitions.

    ``window`` and ``crowd`` correspond to ``seed_window`` and ``crowd`` in the passage rules.
    A key is hot if it occurs in more than ``crowd`` distinct surrounding contexts.
    """

    seed_words: int
    context_words: int
    window: int
    crowd: int
    n_parts: int

    def part_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the partition id for each hash."""
        return (hashes >> np.uint64(32)) * np.uint64(self.n_parts) >> np.uint64(32)


def find_word_offsets(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's start and end byte offsets, and the text boundaries as word indices."""
    in_word = np.zeros(len(data) + 2, bool)
    np.logical_and(
        data != ord(" "), (data < ord("\t")) | (data > ord("\r")), out=in_word[1:-1]
    )
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    splits = bounds[changes(bounds)]
    splits = np.repeat(splits[in_word[splits] & in_word[splits + 1]], 2)
    starts, ends = (
        np.insert(edges, np.searchsorted(edges, splits), splits).reshape(-1, 2).T.copy()
    )
    return starts, ends, np.searchsorted(starts, bounds)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each ASCII-lowercased word, and the text boundaries as word indices.

    Words are processed in chunks because hashing needs many bytes of memory per input byte.
    """
    data, bounds = flatten_strings(texts)
    starts, ends, bounds = find_word_offsets(data, bounds)
    hashes = np.empty(len(starts), np.uint64)
    for chunk_start in range(0, len(starts), WORDS_PER_CHUNK):
        chunk = slice(chunk_start, chunk_start + WORDS_PER_CHUNK)
        offset = starts[chunk_start]
        chunk_bytes = data[offset : ends[chunk][-1]]
        is_upper = (chunk_bytes >= ord("A")) & (chunk_bytes <= ord("Z"))
        hasher = RollingHash(
            chunk_bytes + is_upper.view(np.uint8) * (ord("a") - ord("A"))
        )
        hashes[chunk] = hasher.between(starts[chunk] - offset, ends[chunk] - offset)
    return hashes, bounds


class _SeedBatch:
    """Seeds for a batch of texts, with each seed's text index (``row``) and word offset (``at``)."""

    def __init__(self, texts: pa.Array, length: int) -> None:
        self.words, self.bounds = hash_words(texts)
        self.runs = RollingHash(self.words)
        self.hashes = self.runs.sliding(length)
        self.counts = np.maximum(np.diff(self.bounds) - length + 1, 0)
        self.at = concat_ranges(self.bounds[:-1], self.counts)
        self.row = np.repeat(np.arange(len(texts)), self.counts)

    def widened(self, before: int, length: int, indices: np.ndarray) -> np.ndarray:
        """Hash words [start - before, start + length) for the given seeds, clipped to each text."""
        offsets, row = self.at[indices], self.row[indices]
        text_start = self.bounds[row]
        text_end = self.bounds[row + 1]
        hashes = self.runs.between(
            np.maximum(offsets - before, text_start),
            np.minimum(offsets + length, text_end),
        )
        return (hashes >> np.uint64(32)).astype(np.uint32)


def _with_side_hashes(seeding: SeedConfig, batch: pa.RecordBatch) -> np.ndarray:
    """Return each seed with a side hash that covers one extra word on either side.

    The side hash is zero at text boundaries and for minimizers, which link neighbouring seeds.
    """
    seeds = _SeedBatch(batch["text"], seeding.seed_words)
    text_starts = seeds.bounds[:-1][seeds.counts > 0]
    counts = seeds.counts[seeds.counts > 0]
    windows = concat_ranges(text_starts, np.maximum(counts - seeding.window + 1, 0))
    side_hashes = np.zeros(len(seeds.hashes), np.uint32)
    side_hashes[1:-1] = seeds.runs.sliding(seeding.seed_words + 2) >> np.uint64(32)
    side_hashes[minimizers(seeds.hashes, seeding.window)[windows]] = 0
    side_hashes[text_starts] = side_hashes[text_starts + counts - 1] = 0
    partition_ids = np.repeat(batch["part"].to_numpy(), seeds.counts)
    return records(
        _SEED_DTYPE, seeds.hashes[seeds.at], side_hashes[seeds.at], partition_ids
    )


def _concat_and_clear(chunks: list[np.ndarray]) -> np.ndarray:
    """Concatenate the record arrays and clear the input list to release their memory."""
    combined = np.frombuffer(b"".join(chunks), chunks[0].dtype)
    chunks.clear()
    return combined


def _coalesce_chunks(
    chunks: Iterator[np.ndarray], min_records: int
) -> Iterator[np.ndarray]:
    """Merge consecutive chunks to at least ``min_records`` records each. The last may be smaller."""
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        if (size := size + len(chunk)) >= min_records:
            yield _concat_and_clear(buffer)
            size = 0
    if size:
        yield _concat_and_clear(buffer)


def _extract_seeds(seeding: SeedConfig, batches: Batches) -> Batches:
    chunks = (
        _with_side_hashes(seeding, batch)
        for batch in split_batches_by_size(batches, "text", BATCH_BYTES)
    )
    for seeds in _coalesce_chunks(chunks, SEEDS_PER_CHUNK):
        yield serialize_blocks(seeds, seeding.part_of(seeds["seed"]))


def _filter_candidate_seeds(batches: Batches) -> Batches:
    """Yield each partition's repeated seeds, excluding those implied by neighbouring seeds.

    Between steps, at most two records are kept per seed and partition, regardless of frequency.
    """
    seeds = np.empty(0, _SEED_DTYPE)
    is_candidate = np.empty(0, bool)
    chunks = (
        deserialize_blocks(batch, _SEED_DTYPE)
        for batch in split_batches_by_size(batches, "block", BATCH_BYTES)
    )
    for chunk in _coalesce_chunks(chunks, SEEDS_PER_STEP):
        seeds = _concat_and_clear([seeds, chunk]) if len(seeds) else chunk
        seeds = seeds.take(np.argsort(seeds["seed"]))
        is_first = changes(seeds["seed"])
        is_singleton = is_first & np.append(is_first[1:], True)
        singletons, repeated = seeds.compress(is_singleton), seeds.compress(
            ~is_singleton
        )
        group_ids = np.cumsum(is_first[~is_singleton]) - 1
        group_starts = np.flatnonzero(changes(group_ids))
        min_sides, max_sides = (
            f.reduceat(repeated["sides"], group_starts)
            for f in (np.minimum, np.maximum)
        )
        repeated["sides"] = (min_sides * (min_sides == max_sides))[group_ids]
        order = np.argsort(composite_keys := group_ids << 32 | repeated["part"])
        is_first = changes(composite_keys[order])
        keep_mask = is_first | np.roll(is_first, 1)
        repeated = repeated.take(order[keep_mask])
        seeds = _concat_and_clear([repeated, singletons])
        is_candidate = is_first[keep_mask] & (repeated["sides"] == 0)
    candidates = seeds.compress(is_candidate)
    yield serialize_blocks(candidates["seed"], candidates["part"])


def find_candidate_seeds(corpus: DataFrame, seeding: SeedConfig) -> DataFrame:
    """Return blocks of the first, last and minimizer seeds of every repeated word sequence."""
    seeds = map_batches(
        corpus.select("part", "text"), partial(_extract_seeds, seeding), BLOCK_SCHEMA
    )
    return map_groups(seeds, ["part"], _filter_candidate_seeds, BLOCK_SCHEMA)


def _extract_occurrences(
    seeding: SeedConfig, docs: pa.Table, needed: pa.Table
) -> Batches:
    candidates = deserialize_blocks(needed, _HASH_DTYPE)
    # Most seeds are not candidates, so reject them early with a small hash-prefix lookup table.
    prefix_bits = len(candidates).bit_length() + 3
    prefix_filter = np.zeros(1 << prefix_bits, bool)
    shift = np.uint64(64 - prefix_bits)
    prefix_filter[candidates >> shift] = True
    candidates = pd.Index(candidates)
    for batch in split_batches_by_size(
        docs.sort_by("doc_id").to_batches(), "text", BATCH_BYTES
    ):
        seeds = _SeedBatch(batch["text"], seeding.seed_words)
        hashes = seeds.hashes[seeds.at]
        indices = np.flatnonzero(prefix_filter.take((hashes >> shift).view(np.int64)))
        indices = indices[candidates.get_indexer(hashes[indices]) >= 0]
        offsets = seeds.at[indices]
        row = seeds.row[indices]
        doc_ids = batch["doc_id"].to_numpy()[row]
        starts = offsets - seeds.bounds[row]
        prev_word_hashes = (seeds.words[offsets - 1] >> np.uint64(32)).astype(np.uint32)
        occurrences = records(
            _OCCURRENCE_DTYPE,
            seeds.hashes[offsets],
            doc_ids,
            starts,
            seeds.widened(CONTEXT_WORDS, seeding.seed_words + CONTEXT_WORDS, indices),
            np.where(starts > 0, prev_word_hashes, doc_ids.astype(np.uint32)),
            seeds.widened(0, seeding.context_words, indices),
            offsets + seeding.context_words <= seeds.bounds[row + 1],
        )
        yield serialize_blocks(occurrences, batch["part"].to_numpy()[row])


def find_seed_occurrences(
    needed: DataFrame, corpus: DataFrame, seeding: SeedConfig
) -> DataFrame:
    """Return blocks of the occurrences of the candidate seeds in ``needed``, with context hashes.

    ``context`` hashes the longer n-gram starting at the seed, if any. ``around`` hashes the seed
    plus ``CONTEXT_WORDS`` words on either side. ``before`` is the hash of the preceding word, or
    the document id at the start of a text.
    """
    return map_cogroups(
        corpus, needed, "part", partial(_extract_occurrences, seeding), BLOCK_SCHEMA
    )


def _sort_by_key(items: np.ndarray) -> np.ndarray:
    return items.take(argsort_by_columns(items["key"], items["doc_id"], items["start"]))


def _key_occurrences(seeding: SeedConfig, occurrences: np.ndarray) -> np.ndarray:
    """Key each occurrence by its seed, and again by seed and context if it has a full context."""

    def with_keys(keys: np.ndarray, rows: np.ndarray, length: int) -> np.ndarray:
        return records(
            _KEYED_OCCURRENCE_DTYPE,
            keys,
            rows["doc_id"],
            rows["start"],
            rows["around"],
            length,
        )

    with_context = occurrences.compress(occurrences["has_context"])
    context_keys = (
        with_context["seed"]
        + (with_context["context"] + np.uint64(1)) * _HASH_MULTIPLIER
    )
    keyed_by_seed = with_keys(occurrences["seed"], occurrences, seeding.seed_words)
    return np.concatenate(
        [keyed_by_seed, with_keys(context_keys, with_context, seeding.context_words)]
    )


def _find_distinct_contexts(
    occurrences: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return dense key ids and the indices of each key's first ``limit`` distinct contexts.

    ``occurrences`` must be sorted by key and position. Contexts are compared on ``around``.
    """
    key_ids = np.cumsum(changes(occurrences["key"])) - 1
    first_indices = first_occurrence_indices(key_ids << 32 | occurrences["around"])
    counts = np.bincount(key_ids[first_indices])
    return (
        key_ids,
        first_indices[
            concat_ranges(np.cumsum(counts) - counts, np.minimum(counts, limit))
        ],
    )


def _select_representatives(seeding: SeedConfig, batches: Batches) -> Batches:
    """Select enough occurrences of each key in a partition to determine whether it is hot.

    The first representative of each key carries its total count for the partition.
    """
    blocks = pa.Table.from_batches(list(batches))
    keyed = _sort_by_key(
        _key_occurrences(seeding, deserialize_blocks(blocks, _OCCURRENCE_DTYPE))
    )
    key_ids, indices = _find_distinct_contexts(keyed, seeding.crowd + 1)
    counts = np.bincount(key_ids)
    key_ids = key_ids[indices]
    selected = keyed.take(indices)
    representatives = records(
        _REPRESENTATIVE_DTYPE,
        *(selected[name] for name in ("key", "doc_id", "start", "around")),
        keyed["doc_id"][np.cumsum(counts) - 1][key_ids],
        counts[key_ids] * changes(key_ids),
        blocks["part"][0].as_py(),
    )
    yield serialize_blocks(representatives, seeding.part_of(representatives["key"]))


def _sources(seeding: SeedConfig, batches: Batches) -> Batches:
    representatives = _sort_by_key(
        deserialize_blocks(pa.Table.from_batches(list(batches)), _REPRESENTATIVE_DTYPE)
    )
    key_ids, indices = _find_distinct_contexts(representatives, seeding.crowd + 1)
    key_starts = np.flatnonzero(changes(key_ids))
    n_sources = np.bincount(key_ids[indices])
    is_hot = n_sources > seeding.crowd
    in_multiple_docs = representatives["doc_id"][key_starts] < np.maximum.reduceat(
        representatives["last_id"], key_starts
    )
    hot_counts = np.add.reduceat(representatives["count"], key_starts) * (
        is_hot & in_multiple_docs
    )

    probe_indices = np.flatnonzero(representatives["count"])
    n_matches = np.where(is_hot, 1, n_sources)[key_ids[probe_indices]]
    offsets = (np.cumsum(n_sources) - n_sources)[key_ids[probe_indices]]
    matched = representatives.take(indices[concat_ranges(offsets, n_matches)])
    probe_indices = np.repeat(probe_indices, n_matches)
    sources = records(
        _SOURCE_DTYPE,
        matched["key"],
        matched["doc_id"],
        matched["start"],
        hot_counts[key_ids[probe_indices]],
    )
    keep_mask = (sources["doc_id"] < representatives["last_id"][probe_indices]) | (
        sources["n_crowded"] > 0
    )
    yield serialize_blocks(
        sources.compress(keep_mask), representatives["part"][probe_indices[keep_mask]]
    )


def find_sources(occurrences: DataFrame, seeding: SeedConfig) -> DataFrame:
    """Return blocks of the earliest corpus occurrences of each partition's keys, one per context.

    For a hot key, only the earliest occurrence overall is returned.
    """
    representatives = map_groups(
        occurrences, ["part"], partial(_select_representatives, seeding), BLOCK_SCHEMA
    )
    return map_groups(
        representatives, ["part"], partial(_sources, seeding), BLOCK_SCHEMA
    )


class _SourceIndex:
    """Sorted index for looking up sources by key."""

    def __init__(self, sources: np.ndarray) -> None:
        self._sources = sources.take(np.argsort(sources["key"]))
        self._keys = np.ascontiguousarray(self._sources["key"])

    def of(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matches as parallel arrays of indices into ``keys`` and source records."""
        order = np.argsort(keys)
        low, high = (
            np.searchsorted(self._keys, keys[order], side) for side in ("left", "right")
        )
        return np.repeat(order, high - low), self._sources.take(
            concat_ranges(low, high - low)
        )


def matches(
    seeding: SeedConfig, place_blocks: pa.Table, source_blocks: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Join a partition's occurrences to their earlier sources, in chunks of whole documents.

    Yields parallel arrays of occurrences (doc_id, start, length) and sources (doc_id, start).
    """
    occurrences = deserialize_blocks(place_blocks, _OCCURRENCE_DTYPE)
    source_index = _SourceIndex(deserialize_blocks(source_blocks, _SOURCE_DTYPE))
    doc_starts = np.flatnonzero(changes(occurrences["doc_id"]))
    for start, end in pairwise(
        [*doc_starts[changes(doc_starts // OCCURRENCES_PER_CHUNK)], len(occurrences)]
    ):
        keyed = _key_occurrences(seeding, occurrences[start:end])
        indices, matched = source_index.of(keyed["key"])
        is_earlier = matched["doc_id"] < keyed["doc_id"][indices]
        yield keyed.take(indices[is_earlier]), matched.compress(is_earlier)


def _filter_hot_seeds(place_blocks: pa.Table, source_blocks: pa.Table) -> Batches:
    occurrences, sources = deserialize_blocks(
        place_blocks, _OCCURRENCE_DTYPE
    ), deserialize_blocks(source_blocks, _SOURCE_DTYPE)
    indices, matched = _SourceIndex(sources.compress(sources["n_crowded"] > 0)).of(
        occurrences["seed"]
    )
    occurrences = occurrences.take(indices)
    hot_seeds = records(
        HOT_SEED_DTYPE,
        *(occurrences[name] for name, _ in _OCCURRENCE_FIELDS),
        matched["n_crowded"],
    )
    yield serialize_blocks(
        hot_seeds, np.full(len(hot_seeds), place_blocks["part"][0].as_py())
    )


def find_hot_seeds(occurrences: DataFrame, sources: DataFrame) -> DataFrame:
    """Return blocks of each partition's hot seed occurrences, with each seed's total ``count``."""
    return map_cogroups(occurrences, sources, "part", _filter_hot_seeds, BLOCK_SCHEMA)
