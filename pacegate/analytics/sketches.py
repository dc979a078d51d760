"""Approximate aggregations using fixed-size, mergeable sketches built in a single pass."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from pacegate.detection.segments import filter_finite_readings
from pacegate.functions.times import explode_calendar_periods, utc_date
from pacegate.records.entries import explode_entries
from pacegate.road.cameras import with_camera

# 2^14 HyperLogLog registers give a standard error of 0.8%.
REGISTER_BITS = 14

# The relative rank error of a percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1000

# A frequent-items sketch with m counters has an error of at most 3.5 / m of the total item count.
_COUNTERS_PER_ERROR = 3.5

# Sketches are first merged in this many groups, so that no single task receives all of them.
_MERGE_GROUPS = 256


def _get_dated_passages(passages: DataFrame, cameras: DataFrame) -> DataFrame:
    valid_passages = with_camera(passages.dropna(subset="passed_at"), cameras)
    return valid_passages.withColumn("passed_date", utc_date("passed_at"))


def build_daily_plate_sketches(passages: DataFrame, cameras: DataFrame) -> DataFrame:
    """Count passages with a plate and build an HLL sketch of plates per known camera and day."""
    # Hash the plates first because the sketch ignores empty strings.
    return (
        _get_dated_passages(passages.dropna(subset="car_plate"), cameras)
        .groupBy("camera_id", "passed_date")
        .agg(
            count("*").alias("n_passages"),
            hll_sketch_agg(xxhash64("car_plate"), REGISTER_BITS).alias("plates"),
        )
    )


def estimate_distinct_vehicles(sketches: DataFrame) -> DataFrame:
    """Estimate distinct plates per camera by day, week and month by merging the daily sketches."""
    return (
        sketches.select("*", explode_calendar_periods("passed_date"))
        .groupBy("camera_id", "grain", "period_start")
        .agg(
            F.sum("n_passages").alias("n_passages"),
            hll_sketch_estimate(hll_union_agg("plates")).alias("n_vehicles"),
        )
    )


def estimate_speed_percentiles(passages: DataFrame, cameras: DataFrame) -> DataFrame:
    """Estimate the median, 75th and 90th percentile speed per known camera and day."""
    percentiles = (50, 75, 90)
    estimates = percentile_approx(
        "speed_reading", [p / 100 for p in percentiles], RANK_ACCURACY
    )
    return (
        _get_dated_passages(filter_finite_readings(passages), cameras)
        .groupBy("camera_id", "passed_date")
        .agg(
            count("*").alias("n_readings"),
            *[estimates[index].alias(f"p{p}") for index, p in enumerate(percentiles)],
        )
    )


def find_frequent_offenders(documents: DataFrame, min_share: float) -> DataFrame:
    """Return every plate with at least ``min_share`` of the entries, and none below half of that.

    The count error is at most a quarter of that share, so the cutoff is midway between the bounds.
    """
    n_counters = math.ceil(_COUNTERS_PER_ERROR / (min_share / 4))
    top_k = math.ceil(2 / min_share)
    partial_sketch = call_function(
        "approx_top_k_accumulate", col("car_plate"), lit(n_counters)
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(n_counters)
    )
    frequent_items = call_function("approx_top_k_estimate", col("sketch"), lit(top_k))
    return (
        explode_entries(documents)
        .select(
            "car_plate", (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(partial_sketch.alias("sketch"), count("*").alias("n_total"))
        # Without a grouping key, Spark needs a sketch from every partition and fails on empty ones.
        .groupBy(lit("all").alias("everything"))
        .agg(merged_sketch.alias("sketch"), F.sum("n_total").alias("n_total"))
        .select(inline(frequent_items).alias("car_plate", "n_violations"), "n_total")
        .filter(col("n_violations") >= 0.75 * min_share * col("n_total"))
    )
