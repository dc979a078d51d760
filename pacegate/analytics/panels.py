"""Count and speed dashboard panels, built from flattened violations.

A distributed top-k limits each panel to its latest few rows before any window function runs.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    desc,
    greatest,
    lag,
    lit,
    percentile,
    row_number,
)

from pacegate.analytics.counts import is_spike, count_violations_by_period
from pacegate.analytics.speeds import with_rolling_anomaly
from pacegate.functions.speeds import HIGH_SPEED, LOW_SPEED, speed_band
from pacegate.functions.times import MINUTE

PANEL_BARS = 10
PANEL_SPEEDS = 100

# Minimum colour intensity of a bar.
MIN_WEIGHT = 0.2

# Columns of a speed panel data point, in sort key order.
POINT_COLUMNS = ["timestamp_start", "violation_id", "measured_speed"]


def _flag_extremes(value_col: str, order_col: str) -> list[Column]:
    """Flag the rows with the minimum and maximum value, breaking ties by lowest ``order_col``."""
    return [
        (row_number().over(Window.orderBy(direction(value_col), order_col)) == 1).alias(
            name
        )
        for name, direction in (("is_min", asc), ("is_max", desc))
    ]


def get_latest_counts(
    violations: DataFrame, size: int = PANEL_BARS, bar: timedelta = MINUTE
) -> DataFrame:
    """Count violations by start time in the latest ``size`` non-empty periods of length ``bar``."""
    period_counts = count_violations_by_period(violations, bar, "minute_start")
    return period_counts.orderBy(desc("minute_start")).limit(size)


def in_latest_bars(
    points: DataFrame, size: int = PANEL_BARS, bar: timedelta = MINUTE
) -> DataFrame:
    """Return the distinct points in the latest bars, filtering first to deduplicate fewer rows."""
    cutoff = get_latest_counts(points, size, bar).agg(F.min("minute_start")).scalar()
    return (
        points.filter(col("timestamp_start") >= cutoff)
        .select(*POINT_COLUMNS)
        .distinct()
    )


def count_panel(
    violations: DataFrame, size: int = PANEL_BARS, bar: timedelta = MINUTE
) -> DataFrame:
    """Return the latest bars with display weights, min/max flags, mean count and spike flags."""
    count = col("n_violations")
    panel_window = Window.partitionBy()
    previous_count = lag(count).over(Window.orderBy("minute_start"))
    return get_latest_counts(violations, size, bar).select(
        "minute_start",
        count,
        greatest(count / F.max(count).over(panel_window), lit(MIN_WEIGHT)).alias(
            "weight"
        ),
        *_flag_extremes("n_violations", "minute_start"),
        avg(count).over(panel_window).alias("avg_count"),
        is_spike(count, previous_count).alias("is_spike"),
    )


def get_latest_speeds(violations: DataFrame, size: int = PANEL_SPEEDS) -> DataFrame:
    """Return the latest ``size`` points with a non-null speed."""
    points = violations.select(*POINT_COLUMNS).filter(col("measured_speed").isNotNull())
    return points.orderBy(*map(desc, POINT_COLUMNS)).limit(size)


def speed_panel(
    violations: DataFrame,
    size: int = PANEL_SPEEDS,
    high: float = HIGH_SPEED,
    low: float = LOW_SPEED,
) -> DataFrame:
    """Return the latest speeds with bands, anomalies, min/max flags, mean and percentiles."""
    speed = col("measured_speed")
    panel_window = Window.partitionBy()
    series = get_latest_speeds(violations, size).withColumn(
        "seq", row_number().over(Window.orderBy(*POINT_COLUMNS))
    )
    return with_rolling_anomaly(series, Window.orderBy("seq")).select(
        "seq",
        "violation_id",
        "timestamp_start",
        speed,
        "rolling_mean",
        speed_band(speed, high, low).alias("band"),
        "anomaly",
        *_flag_extremes("measured_speed", "seq"),
        avg(speed).over(panel_window).alias("avg_speed"),
        *[
            percentile(speed, p / 100).over(panel_window).alias(f"p{p}")
            for p in (50, 75, 90)
        ],
    )
