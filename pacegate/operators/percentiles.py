"""Exact percentiles for groups of any size.

Spark's ``percentile`` holds a group's distinct values in one task's memory. This module counts
equal values before the shuffle and ranks them with running sums distributed across tasks::

    ranked = rank_values(passages, ["camera_id"], "speed_reading")
    ranked.groupBy("camera_id").agg(row_count(), mean(), *percentiles(50, 90))
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    try_divide,
    when,
)

from pacegate.operators.ordered import RunningAggregate, with_running_aggregates


def rank_values(
    df: DataFrame, keys: list[str], value: Column | str, *aggregates: Column
) -> DataFrame:
    """Return one row per group and distinct ``value``, with its frequency (``copies``) and rank.

    Extra ``aggregates`` are computed per group and value. Null values are kept but not ranked.
    """
    value_counts = (
        df.withColumn("value", col(value) if isinstance(value, str) else value)
        .groupBy(*keys, "value")
        .agg(count("*").alias("copies"), *aggregates)
    )
    weight = when(col("value").isNotNull(), col("copies"))
    return with_running_aggregates(
        value_counts,
        keys,
        ["value"],
        _below=RunningAggregate(F.sum, weight, "earlier"),
        _total=RunningAggregate(F.sum, weight, "all"),
    )


def _value_at_rank(rank: Column) -> Column:
    n_below = coalesce("_below", lit(0))
    return F.max(
        when((n_below <= rank) & (rank < n_below + col("copies")), col("value"))
    )


def percentile(percent: float) -> Column:
    """Compute a percentile of ranked values, interpolating linearly between adjacent ranks."""
    rank = (col("_total") - 1) * (percent / 100)
    lower = _value_at_rank(floor(rank))
    upper = _value_at_rank(ceil(rank))
    return lower + (upper - lower) * F.max(rank - floor(rank))


def percentiles(*percents: int) -> list[Column]:
    """Return one aggregate column per percentile, named p50, p90 and so on."""
    return [percentile(percent).alias(f"p{percent}") for percent in percents]


def row_count(condition: Column | None = None) -> Column:
    """Count the input rows represented by ranked values, optionally filtered by ``condition``."""
    frequency = col("copies")
    return F.sum(
        frequency if condition is None else when(condition, frequency).otherwise(0)
    )


def mean() -> Column:
    """Compute the frequency-weighted mean of ranked values, ignoring nulls."""
    value = col("value")
    return try_divide(F.sum(value * col("copies")), row_count(value.isNotNull()))
