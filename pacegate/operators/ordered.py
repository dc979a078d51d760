"""Running aggregates over ordered rows, without requiring a whole key to fit in one task.

Rows are range-partitioned into slices of similar size, so a hot key spans several slices.
A window function runs within each slice. Aggregates cross slice boundaries through a carryover
table with at most two rows per slice, since only a slice's first and last keys can span slices.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    monotonically_increasing_id,
    spark_partition_id,
)

from pacegate.operators.joins import is_small
from pacegate.storage.files import checkpoint

Aggregate = Callable[[Column | str], Column]


def _null_safe_add(first: Column, second: Column) -> Column:
    return coalesce(first + second, first, second)


_COMBINERS = {F.sum: _null_safe_add, F.min: least, F.max: greatest}


@dataclass(frozen=True)
class RunningAggregate:
    """``F.sum``, ``F.min`` or ``F.max`` of a value over the earlier, later or all rows of a key.

    The result is null for an empty frame. For a struct that begins with the sort columns, the max
    over earlier rows is the previous row (lag) and the min over later rows is the next row (lead).
    """

    aggregate: Aggregate
    value: Column | str
    rows: Literal["earlier", "later", "all"]

    def frame(self, partition_by: list[str], order_by: list[str]) -> WindowSpec:
        """Build the window spec. Later rows are scanned in reverse to keep the cost linear."""
        window = Window.partitionBy(*partition_by)
        if self.rows == "all":
            return window.orderBy(*order_by).rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        direction = asc if self.rows == "earlier" else desc
        return window.orderBy(*map(direction, order_by)).rowsBetween(
            Window.unboundedPreceding, -1
        )


def _aggregate_within_slices(
    sliced: DataFrame,
    keys: list[str],
    order_by: list[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    return sliced.withColumns(
        {
            name: spec.aggregate(spec.value).over(
                spec.frame(["_slice", *keys], order_by)
            )
            for name, spec in aggregates.items()
        }
    )


def _compute_slice_carryover(
    sliced: DataFrame, keys: list[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """For each slice of a key that spans several, compute the carryover from its other slices."""
    partial_aggregates = sliced.groupBy("_slice", *keys).agg(
        *[spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items()]
    )
    carryover = partial_aggregates.select(
        *[col(key).alias(f"_carried_{key}") for key in ["_slice", *keys]],
        *[
            spec.aggregate(name)
            .over(spec.frame(keys, ["_slice"]))
            .alias(f"_carried_{name}")
            for name, spec in aggregates.items()
        ],
        count("*").over(Window.partitionBy(*keys)).alias("_parts"),
    )
    return carryover.filter(col("_parts") > 1)


def with_running_aggregates(
    df: DataFrame, keys: list[str], order_by: list[str], **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates in the given order, per key or globally if ``keys`` is empty.

    Rows that tie on ``order_by`` stay in one slice, so it should end with tie-breaker columns.
    """
    # Range boundaries are sampled; checkpoint so that both consumers see the same partitioning.
    sliced = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    join_conditions = [
        col(key).eqNullSafe(col(f"_carried_{key}")) for key in ["_slice", *keys]
    ]
    # Windows need a partitioning known to Spark. Partitioning by id gives each slice its own task.
    (max_slice_id,) = sliced.agg(F.max("_slice")).first()
    repartitioned = sliced.repartitionById((max_slice_id or 0) + 1, "_slice")
    joined = _aggregate_within_slices(repartitioned, keys, order_by, aggregates).join(
        broadcast(_compute_slice_carryover(sliced, keys, aggregates)),
        join_conditions,
        "left",
    )

    def merge_carryover(name: str, spec: RunningAggregate) -> Column:
        combine = coalesce if spec.rows == "all" else _COMBINERS[spec.aggregate]
        return combine(col(f"_carried_{name}"), col(name)).alias(name)

    return joined.select(
        *df.columns, *[merge_carryover(*item) for item in aggregates.items()]
    )


def dimension_with_running_aggregates(
    df: DataFrame, order_by: list[str], **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates over a whole dimension table, in one partition if it is small."""
    if not is_small(df):
        return with_running_aggregates(df, [], order_by, **aggregates)
    sliced = df.coalesce(1).withColumn("_slice", spark_partition_id())
    return _aggregate_within_slices(sliced, [], order_by, aggregates).drop("_slice")


def with_row_numbers(df: DataFrame, order_by: list[str], output_col: str) -> DataFrame:
    """Add a global, 1-based row number in the given order."""
    # Generated ids are consecutive within a partition, so each slice needs only an offset.
    sliced = checkpoint(
        df.orderBy(*order_by).withColumns(
            {"_slice": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    slice_stats = sliced.groupBy("_slice").agg(
        count("*").alias("size"), F.max("_id").alias("last_id")
    )
    last_row_number = F.sum("size").over(Window.orderBy("_slice"))
    offsets = slice_stats.select(
        "_slice", (last_row_number - col("last_id")).alias("_offset")
    )
    return sliced.join(broadcast(offsets), "_slice").select(
        *df.columns, (col("_id") + col("_offset")).alias(output_col)
    )
