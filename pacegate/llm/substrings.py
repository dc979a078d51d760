"""Exact substring deduplication (Lee et al., ACL 2022).

A corpus-wide suffix array does not fit on one machine, so the corpus is partitioned into bins
that can be merged independently. A window's *key* is the hash of its minimizer, so identical
windows share a key, and a *segment* is a run of windows with the same key. A key that occurs once
cannot be part of a repeat, and identical segments are reduced to their first occurrence. The rest
are partitioned into bins by key. Each shard of a bin gets a Burrows-Wheeler transform, and the
bin's transforms are merged to find its repeated windows (see ``bwt``).

Hashes are used only for partitioning. Windows are always compared on their bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    get,
    inline,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from pacegate.llm.batches import (
    RollingHash,
    changes,
    flatten_strings,
    minimizers,
    split_batches_by_size,
)
from pacegate.llm.bwt import Transform, find_repeated_intervals
from pacegate.llm.expressions import let
from pacegate.llm.rows import select_texts
from pacegate.llm.tasks import Batches, map_batches
from pacegate.operators.joins import broadcast_or_salted_lookup
from pacegate.storage.files import temporary_folder
from pacegate.storage.tables import stored

# Documents of any length are processed in overlapping blocks of this many windows.
BLOCK_WINDOWS = 1 << 17

# Minimizer lengths as fractions of the window. A key whose text exceeds a bin is repartitioned
# using the next length. The last is the full window, so no key is left with many distinct texts.
MINIMIZER_SHARES = (0.32, 0.8, 1.0)

# Text with a short period has a single key, so it is split into segments of about this length.
SEGMENT_WINDOWS = 256

BIN_BYTES = 1 << 18
SHARDS_PER_BIN = 4

_RUN_COLUMNS = ["doc_id", "start", "n_windows"]
_RUN_SCHEMA = "doc_id BIGINT, start INT, n_windows INT"
_SEGMENT_SCHEMA = f"{_RUN_SCHEMA}, block INT, key BIGINT, periodic BOOLEAN"
_SHARD_SCHEMA = f"bin BIGINT, preceding BINARY, heads ARRAY<BIGINT>, runs ARRAY<STRUCT<{_RUN_SCHEMA}>>"


def _split_into_blocks(corpus: DataFrame, length: int) -> DataFrame:
    """Split documents into (doc_id, block, text) rows, where ``block`` is the start byte offset."""

    def split_text(text: Column) -> Column:
        def build_block(start: Column) -> Column:
            block_text = substring(text, start + 1, BLOCK_WINDOWS + length - 1)
            return struct(start.alias("block"), block_text.alias("text"))

        return F.transform(
            sequence(lit(0), F.length(text) - length, lit(BLOCK_WINDOWS)), build_block
        )

    eligible_docs = corpus.filter(F.length("text") >= length)
    return eligible_docs.select("doc_id", inline(let(col("text"), split_text)))


def _split_into_segments(length: int, key_length: int, batches: Batches) -> Batches:
    """Split blocks into segments. A segment is ``periodic`` if its minimizer repeats within it."""
    for batch in split_batches_by_size(batches, "text", BLOCK_WINDOWS):
        data, bounds = flatten_strings(batch["text"])
        hashes = RollingHash(data).sliding(key_length)
        minimizer_indices = minimizers(hashes, length - key_length + 1)

        limits = bounds[1:] - length + 1
        is_split = np.append(changes(minimizer_indices), True)
        is_split[bounds[:-1]] = is_split[limits] = True
        splits = np.flatnonzero(is_split)
        row = np.searchsorted(bounds, splits[:-1], side="right") - 1
        in_bounds = splits[:-1] < limits[row]
        starts = splits[:-1][in_bounds]
        sizes = np.diff(splits)[in_bounds]
        row = row[in_bounds]

        keys = hashes[minimizer_indices[starts]].view(np.int64)
        offsets = starts - bounds[row]
        group_starts = np.flatnonzero(
            changes(keys) | changes(row) | changes(offsets // SEGMENT_WINDOWS)
        )
        block_offsets = batch["block"].to_numpy()[row[group_starts]]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].to_numpy()[row[group_starts]],
                "start": (block_offsets + offsets[group_starts]).astype(np.int32),
                "n_windows": np.add.reduceat(sizes, group_starts).astype(np.int32),
                "block": block_offsets,
                "key": keys[group_starts],
                "periodic": np.diff(group_starts, append=len(keys)) > 1,
            }
        )


def _find_candidate_segments(
    blocks: DataFrame, length: int, fraction: float, folder: str
) -> DataFrame:
    """Return, for each block, the ``segments`` whose key occurs more than once."""
    segmenter = partial(_split_into_segments, length, max(round(length * fraction), 1))
    segments = map_batches(blocks, segmenter, _SEGMENT_SCHEMA)
    counts = segments.groupBy("key").agg(
        F.sum(col("periodic").cast("int") + 1).alias("count")
    )
    repeated_keys = stored(counts.filter(col("count") > 1), folder)
    segment = struct("start", "n_windows", "key", "periodic")
    candidates = (
        broadcast_or_salted_lookup(
            segments, repeated_keys, ["key"], "inner", fact_count="count"
        )
        .groupBy("doc_id", "block")
        .agg(sort_array(collect_list(segment)).alias("segments"))
    )
    return stored(candidates, folder)


def _find_first_occurrences(
    blocks: DataFrame, candidates: DataFrame, length: int
) -> DataFrame:
    """Deduplicate candidate segments by text, keeping the position of the first occurrence."""

    def with_texts(text: Column) -> Column:
        def add_text(segment: Column) -> Column:
            start = segment["start"] - col("block") + 1
            n_bytes = segment["n_windows"] + length - 1
            return segment.withField("text", substring(text, start, n_bytes))

        return F.transform("segments", add_text)

    segments = blocks.join(candidates.hint("merge"), ["doc_id", "block"]).select(
        "doc_id", inline(let(col("text"), with_texts))
    )
    first_occurrences = segments.groupBy("key", "text").agg(
        F.min(struct(*_RUN_COLUMNS, "periodic")).alias("first")
    )
    return first_occurrences.select("key", "text", "first.*")


def _transform_shard(segments: pa.Table) -> pa.Table:
    transform = Transform.of(*flatten_strings(segments["text"].combine_chunks()))
    runs = segments.select(_RUN_COLUMNS).to_struct_array().combine_chunks()
    return pa.table(
        {
            "bin": segments["bin"][:1],
            "preceding": [transform.preceding.tobytes()],
            "heads": [transform.heads],
            "runs": pa.ListArray.from_arrays([0, len(runs)], runs),
        }
    )


def _merge_bin(shards: pa.Table, length: int) -> pa.Table:
    """Merge a bin's shards and return runs of repeated windows, excluding first occurrences."""
    transforms = [
        Transform(np.frombuffer(preceding.as_py(), np.uint8), heads.values.to_numpy())
        for preceding, heads in zip(shards["preceding"], shards["heads"])
    ]
    runs = [shard.values for shard in shards["runs"]]
    counts = [shard.field("n_windows").to_numpy() for shard in runs]
    windows, intervals = find_repeated_intervals(transforms, counts, length)

    doc_ids, starts, sizes = (
        field.to_numpy() for field in pa.concat_arrays(runs).flatten()
    )
    segment_offsets = np.cumsum(sizes) - sizes
    segment = np.searchsorted(segment_offsets, windows, side="right") - 1
    doc_id = doc_ids[segment]
    start = starts[segment] + windows - segment_offsets[segment]

    order = np.lexsort((start, doc_id, intervals))
    duplicate_indices = order[~changes(intervals[order])]
    duplicate_indices = duplicate_indices[np.argsort(windows[duplicate_indices])]
    doc_id = doc_id[duplicate_indices]
    start = start[duplicate_indices]
    run_starts = np.flatnonzero(
        changes(doc_id) | changes(start - np.arange(len(start)))
    )
    n_windows = np.diff(run_starts, append=len(start)).astype(np.int32)
    return pa.table(
        [doc_id[run_starts], start[run_starts].astype(np.int32), n_windows],
        names=_RUN_COLUMNS,
    )


def _find_repeated_runs(segments: DataFrame, n_bytes: int, length: int) -> DataFrame:
    """Partition distinct segments into bins by key, then transform and merge each bin's shards."""
    partitioned = segments.select(
        *_RUN_COLUMNS,
        "text",
        pmod(xxhash64("key"), lit(n_bytes // BIN_BYTES + 1)).alias("bin"),
        pmod(xxhash64("doc_id", "start"), lit(SHARDS_PER_BIN)).alias("shard"),
    )
    shards = partitioned.groupBy("bin", "shard").applyInArrow(
        _transform_shard, _SHARD_SCHEMA
    )
    return shards.groupBy("bin").applyInArrow(
        lambda bin_shards: _merge_bin(bin_shards, length), _RUN_SCHEMA
    )


def _generate_toggle_runs(
    blocks: DataFrame, length: int, folder: str
) -> Iterator[DataFrame]:
    """Yield DataFrames of window runs. A window is a duplicate if an odd number of runs cover it.

    All candidates are toggled to duplicate, their first occurrences are toggled back, and the
    merge toggles the windows that repeat across distinct segments.
    """
    for fraction in MINIMIZER_SHARES:
        candidates = _find_candidate_segments(blocks, length, fraction, folder)
        first_occurrences = stored(
            _find_first_occurrences(blocks, candidates, length), folder
        )
        yield candidates.select("doc_id", inline("segments")).select(*_RUN_COLUMNS)
        yield first_occurrences.select(*_RUN_COLUMNS)

        key_stats = first_occurrences.groupBy("key").agg(
            F.sum(col("periodic").cast("int") + 1).alias("count"),
            F.sum(col("n_windows") + length - 1).alias("key_bytes"),
        )
        repeated_keys = stored(key_stats.filter(col("count") > 1), folder)
        merge_candidates = broadcast_or_salted_lookup(
            first_occurrences, repeated_keys, ["key"], "inner", "count"
        )
        fits_in_bin = (col("key_bytes") <= BIN_BYTES) | lit(
            fraction == MINIMIZER_SHARES[-1]
        )
        bytes_to_merge = F.sum(when(fits_in_bin, col("key_bytes")))
        n_bytes, n_oversized = repeated_keys.agg(
            bytes_to_merge, count_if(~fits_in_bin)
        ).first()
        if n_bytes:
            yield stored(
                _find_repeated_runs(
                    merge_candidates.filter(fits_in_bin), n_bytes, length
                ),
                folder,
            )
        if not n_oversized:
            return
        hot_key_blocks = merge_candidates.filter(~fits_in_bin).select(
            "doc_id", col("start").alias("block"), "text"
        )
        blocks = stored(hot_key_blocks, folder)


def _find_repeated_spans(corpus: DataFrame, length: int) -> DataFrame:
    """Return (doc_id, spans) with the maximal byte ranges covered by duplicate windows."""
    with temporary_folder(corpus.sparkSession) as folder:
        runs = reduce(
            DataFrame.union,
            _generate_toggle_runs(_split_into_blocks(corpus, length), length, folder),
        )
        ends = explode(array("start", col("start") + col("n_windows"))).alias("edge")
        toggle_counts = runs.select("doc_id", ends).groupBy("doc_id", "edge").count()
        net_toggles = toggle_counts.filter(col("count") % 2 == 1).groupBy("doc_id")
        edges_by_doc = stored(
            net_toggles.agg(sort_array(collect_list("edge")).alias("edges"))
        )

    edges, tail_bytes = col("edges"), length - 1

    def has_gap(end: Column, start: Column) -> Column:
        return coalesce(end + tail_bytes < start, lit(True))

    starts = F.filter(
        edges, lambda edge, i: (i % 2 == 0) & has_gap(get(edges, i - 1), edge)
    )
    ends = F.filter(
        edges, lambda edge, i: (i % 2 == 1) & has_gap(edge, get(edges, i + 1))
    )
    spans = arrays_zip(
        starts.alias("start"),
        F.transform(ends, lambda end: end + tail_bytes).alias("end"),
    )
    return edges_by_doc.select("doc_id", spans.alias("spans"))


def remove_repeated_substrings(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that also occurs at an earlier position.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document.
    Substrings never cross documents, may overlap, and are matched against the original input.
    Returns doc_id, ``n_bytes``, the removed ``spans`` (start and end byte offsets) and the ``kept``
    bytes, which may contain partial characters.

    Null text is treated as empty. Among identical texts, the smallest id counts as the original.
    Long texts are not truncated, ids are handled by ``deduplicate_by_id``, other columns are
    ignored, and empty input produces no rows.
    """
    corpus = select_texts(docs).withColumn("text", col("text").cast("binary"))
    spans = coalesce("spans", array())

    def extract_outside_spans(text: Column) -> Column:
        return zip_with(
            array_prepend(spans["end"], 0),
            array_append(spans["start"], F.length(text)),
            lambda start, end: substring(text, start + 1, end - start).cast("string"),
        )

    return corpus.join(
        _find_repeated_spans(corpus, length).hint("merge"), "doc_id", "left"
    ).select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        concat_ws("", let(col("text"), extract_outside_spans))
        .cast("binary")
        .alias("kept"),
    )
