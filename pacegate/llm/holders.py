"""Select the hot seed occurrences needed for passage search, before fetching their context.

An occurrence is "open" if no passage found so far covers its seed. The context words are twenty
times the size of the occurrence record, so occurrences that cannot be part of a candidate pair are
pruned first.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pacegate.llm.batches import changes, first_occurrence_indices, argsort_by_columns
from pacegate.llm.blocks import (
    BLOCK_SCHEMA,
    serialize_blocks,
    records,
    deserialize_blocks,
)
from pacegate.llm.seeds import HOT_SEED_DTYPE, SeedConfig
from pacegate.llm.tasks import Batches, map_groups

_POSITION_FIELDS = "doc_id", "start"
_FLAGGED_OCCURRENCE_DTYPE = np.dtype(
    [*HOT_SEED_DTYPE.descr, ("is_open", "?"), ("follows_open", "?")]
)
_CANDIDATE_SCHEMA = (
    "seed BIGINT, n_blocks BIGINT, usual BIGINT, "
    "doc_id BIGINT, start INT, is_open BOOLEAN, follows_open BOOLEAN"
)


def _count_blocks(occurrences: np.ndarray, block_size: int) -> np.ndarray:
    return np.maximum(-(-occurrences["count"] // block_size), 2)


def _deduplicate_occurrences(occurrences: np.ndarray) -> np.ndarray:
    """Keep all open occurrences and the first covered occurrence per (seed, context).

    The result is sorted by seed, document and start position.
    """
    occurrences = occurrences.take(
        argsort_by_columns(
            occurrences["seed"], occurrences["doc_id"], occurrences["start"]
        )
    )
    context_keys = np.cumsum(changes(occurrences["seed"])) << 32 | occurrences["around"]
    keep_mask = occurrences["is_open"].copy()
    covered_indices = np.flatnonzero(~occurrences["is_open"])
    keep_mask[
        covered_indices[first_occurrence_indices(context_keys[covered_indices])]
    ] = True
    return occurrences.compress(keep_mask)


def _flag_and_partition_occurrences(
    seeding: SeedConfig, block_size: int, batches: Batches
) -> Batches:
    """Flag the open occurrences in one partition, then deduplicate and repartition by seed.

    A seed with more than two blocks of occurrences is salted, with one salt value per block.
    """
    table = pa.Table.from_batches(list(batches))
    occurrences = deserialize_blocks(
        table.filter(table["block"].is_valid()), HOT_SEED_DTYPE
    )
    spans = table.filter(table["block"].is_null()).sort_by(
        [(k, "ascending") for k in _POSITION_FIELDS]
    )
    doc_ids = np.union1d(occurrences["doc_id"], spans["doc_id"].to_numpy())
    # Offset each document into its own range so that one running maximum covers all documents.
    doc_offsets = np.searchsorted(doc_ids, spans["doc_id"].to_numpy()) << 32
    starts = doc_offsets + spans["start"].to_numpy()
    max_ends = np.maximum.accumulate(
        np.append(-1, doc_offsets + spans["end"].to_numpy())
    )

    def is_open(positions: np.ndarray) -> np.ndarray:
        return (
            max_ends[np.searchsorted(starts, positions, "right")]
            < positions + seeding.seed_words
        )

    positions = (np.searchsorted(doc_ids, occurrences["doc_id"]) << 32) + occurrences[
        "start"
    ]
    columns = (occurrences[name] for name in HOT_SEED_DTYPE.names)
    occurrences = _deduplicate_occurrences(
        records(
            _FLAGGED_OCCURRENCE_DTYPE,
            *columns,
            is_open(positions),
            is_open(positions - 1)
        )
    )
    n_blocks = _count_blocks(occurrences, block_size)
    round_robin = np.arange(len(occurrences)) + table["part"][0].as_py()
    salts = (
        np.where(occurrences["is_open"], round_robin, occurrences["around"])
        % n_blocks
        * (n_blocks > 2)
    )
    partition_ids = seeding.part_of(occurrences["seed"]).astype(np.int64) + salts
    yield serialize_blocks(occurrences, partition_ids % seeding.n_parts)


def _most_frequent_words(group_ids: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the most frequent word in each group, breaking ties by the smallest value."""
    keys, counts = np.unique(group_ids << 32 | words, return_counts=True)
    keys = keys[argsort_by_columns(keys >> 32, -counts, np.arange(len(keys)))]
    return keys[changes(keys >> 32)] & 0xFFFFFFFF


def _select_candidates(block_size: int, batches: Batches) -> Batches:
    """Select the occurrences that ``crowds.find_passage_pairs`` may pair.

    Occurrences of salted seeds are deduplicated but not otherwise pruned.
    """
    occurrences = _deduplicate_occurrences(
        deserialize_blocks(
            pa.Table.from_batches(list(batches)), _FLAGGED_OCCURRENCE_DTYPE
        )
    )
    is_group_start = changes(occurrences["seed"])
    n_blocks = _count_blocks(occurrences, block_size)
    group_starts = np.flatnonzero(is_group_start)
    group_ids = np.cumsum(is_group_start) - 1
    doc_rank = np.cumsum(is_group_start | changes(occurrences["doc_id"]))
    prev_word_mode = _most_frequent_words(group_ids, occurrences["before"])[group_ids]
    matches_mode, is_candidate = occurrences["before"] == prev_word_mode, n_blocks > 2
    is_continuation = matches_mode & occurrences["follows_open"]
    for is_probe, is_target in (
        (occurrences["is_open"] & is_continuation, ~matches_mode),
        (occurrences["is_open"] & ~is_continuation, np.ones(len(occurrences), bool)),
    ):
        first_target = np.minimum.reduceat(
            np.where(is_target, doc_rank, len(doc_rank)), group_starts
        )[group_ids]
        last_probe = np.maximum.reduceat(doc_rank * is_probe, group_starts)[group_ids]
        is_candidate |= is_probe & (first_target < doc_rank) | is_target & (
            doc_rank < last_probe
        )
    columns = {
        "seed": occurrences["seed"].view(np.int64),
        "n_blocks": n_blocks,
        "usual": np.where(n_blocks > 2, -1, prev_word_mode),
        **{
            name: occurrences[name]
            for name in (*_POSITION_FIELDS, "is_open", "follows_open")
        },
    }
    yield pa.record_batch(
        {name: column[is_candidate] for name, column in columns.items()}
    )


def find_candidate_occurrences(
    hot_seeds: DataFrame, passage_spans: DataFrame, seeding: SeedConfig, block_size: int
) -> DataFrame:
    """Return open occurrences with potential matches in earlier documents, plus those matches.

    ``hot_seeds`` is the output of ``seeds.find_hot_seeds``, and ``passage_spans`` has the part,
    doc_id, start and end of the passages found so far. Each output row includes ``n_blocks``, the
    number of blocks of ``block_size`` its seed's occurrences are split into, and ``usual``, the
    most frequent word preceding the seed, or -1 if each search must compute that itself.
    """
    combined = hot_seeds.unionByName(passage_spans, allowMissingColumns=True)
    flagged = map_groups(
        combined,
        ["part"],
        partial(_flag_and_partition_occurrences, seeding, block_size),
        BLOCK_SCHEMA,
    )
    return map_groups(
        flagged, ["part"], partial(_select_candidates, block_size), _CANDIDATE_SCHEMA
    )
