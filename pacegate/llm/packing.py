"""Pack document pieces into training sequences using best-fit decreasing bin packing.

Pieces of equal length are interchangeable, so the packing is planned on the histogram of lengths
(Krell et al. 2021), whose size does not depend on the corpus. Each piece is then assigned a slot
based on its rank among pieces of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pacegate.llm.rows import column
from pacegate.operators.joins import MAX_SALTS
from pacegate.storage.tables import stored

# Target number of pieces per salt bucket when ranking pieces of the same length.
PIECES_PER_SALT = 100

PLAN_SCHEMA = (
    "length BIGINT, first_rank BIGINT, first_sequence BIGINT, n_sequences BIGINT,"
    " per_sequence BIGINT, first_offset BIGINT"
)


class Slots(NamedTuple):
    """Slots for ``per_sequence`` equal-length pieces in each sequence of a contiguous range."""

    length: int
    first_rank: int
    first_sequence: int
    n_sequences: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Build a best-fit decreasing packing plan from a histogram of piece lengths.

    The plan uses as many sequences as packing the pieces one at a time would. Identically filled
    sequences are tracked as a single run. Each length splits at most two runs, and a sequence holds
    fewer than sqrt(2 * capacity) distinct lengths, which bounds the size of the plan.
    """
    runs = [(capacity, 0, sum(histogram.values()))]
    plan = []
    for length, count in sorted(histogram.items(), reverse=True):
        n_placed = 0
        while n_placed < count:
            free_space, first_sequence, run_size = runs.pop(
                bisect_left(runs, (length,))
            )
            per_sequence = min(free_space // length, count - n_placed)
            n_filled = min(run_size, (count - n_placed) // per_sequence)
            plan.append(
                Slots(
                    length,
                    n_placed,
                    first_sequence,
                    n_filled,
                    per_sequence,
                    capacity - free_space,
                )
            )
            n_placed += n_filled * per_sequence
            insort(runs, (free_space - per_sequence * length, first_sequence, n_filled))
            if n_filled < run_size:
                insort(
                    runs, (free_space, first_sequence + n_filled, run_size - n_filled)
                )
    return plan


def _with_rank_within_length(
    pieces: DataFrame, histogram: Mapping[int, int]
) -> DataFrame:
    """Add a zero-based ``rank`` per length, salting so that no task sorts a whole large group."""
    salt_counts = [
        (length, min(n // PIECES_PER_SALT + 1, MAX_SALTS))
        for length, n in histogram.items()
    ]
    salts_by_length = pieces.sparkSession.createDataFrame(
        salt_counts, "length BIGINT, salts BIGINT"
    )
    salted = pieces.join(broadcast(salts_by_length), "length").withColumn(
        "salt", pmod(xxhash64("key"), col("salts"))
    )
    bucket_sizes = salted.groupBy("length", "salt").count()
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    bucket_offsets = bucket_sizes.select("length", "salt", rank_offset.alias("before"))
    rank_in_bucket = (
        row_number().over(Window.partitionBy("length", "salt").orderBy("key")) - 1
    )
    ranked = salted.withColumn("within", rank_in_bucket).join(
        bucket_offsets, ["length", "salt"]
    )
    return ranked.withColumn("rank", col("before") + col("within"))


def pack(
    pieces: DataFrame, capacity: int = 2048, key: tuple[str, ...] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within it, without gaps.

    Raises ``ValueError`` if any ``length`` is null or not between 1 and ``capacity``. The ``key``
    columns break ties between pieces of equal length, so the result is independent of partitioning.
    Rows with duplicate keys still get one slot each. All input columns are preserved, except that
    existing ``sequence_id`` and ``offset`` columns are replaced. Empty input yields an empty result.
    """
    passthrough_cols = [
        column(name) for name in pieces.columns if name not in ("sequence_id", "offset")
    ]
    keyed_pieces = stored(
        pieces.select(
            col("length").cast("long"),
            struct(*key).alias("key"),
            struct(*passthrough_cols).alias("row"),
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(keyed_pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    plan = pieces.sparkSession.createDataFrame(
        plan_slots(histogram, capacity), PLAN_SCHEMA
    )
    slot = col("rank") - col("first_rank")
    per_sequence = col("per_sequence")
    pieces_with_plan = _with_rank_within_length(keyed_pieces, histogram).join(
        broadcast(plan), "length"
    )
    return pieces_with_plan.filter(
        (slot >= 0) & (slot < col("n_sequences") * per_sequence)
    ).select(
        "row.*",
        (col("first_sequence") + call_function("div", slot, per_sequence)).alias(
            "sequence_id"
        ),
        (col("first_offset") + slot % per_sequence * col("length")).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one (sequence_id, ids, doc_ids, lengths) row per sequence."""
    piece = struct("offset", "doc_id", "length", "ids")
    grouped = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("pieces")
    )
    return grouped.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )
