"""Completeness and latency metrics for the camera feeds."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, trim

from pacegate.functions.speeds import finite
from pacegate.functions.times import seconds_between
from pacegate.operators.joins import salted_lookup
from pacegate.operators.ordered import RunningAggregate, with_running_aggregates
from pacegate.operators.percentiles import percentile, rank_values, row_count
from pacegate.road.cameras import with_camera


def audit_passage_quality(passages: DataFrame, cameras: DataFrame) -> DataFrame:
    """Count invalid and duplicate passages per feed and camera."""
    has_plate = trim("car_plate") != ""
    has_time = col("passed_at").isNotNull()
    has_speed = finite("speed_reading") >= 0
    n_rows = count("*")
    counts = passages.groupBy("producer_id", "camera_id").agg(
        n_rows.alias("n_rows"),
        (n_rows - count_if(has_plate)).alias("n_no_plate"),
        (n_rows - count_if(has_time)).alias("n_no_time"),
        (n_rows - count_if(has_speed)).alias("n_bad_speed"),
        count_if(has_plate & has_time & has_speed).alias("n_clean"),
        (n_rows - count_distinct("event_id")).alias("n_resent"),
    )
    return with_camera(counts, cameras, "speed_limit", how="left").select(
        "producer_id",
        "camera_id",
        col("speed_limit").isNotNull().alias("is_known_camera"),
        *counts.columns[2:],
    )


def _summarise_delays(passages: DataFrame, allowed_lateness: timedelta) -> DataFrame:
    delay = col("value")
    ranked = rank_values(
        passages, ["producer_id"], seconds_between("passed_at", "sent_at")
    )
    return ranked.groupBy("producer_id").agg(
        row_count().alias("n_rows"),
        row_count(delay < 0).alias("n_early"),
        row_count(delay > allowed_lateness.total_seconds()).alias("n_late"),
        F.max(delay).alias("max_delay"),
        percentile(50).alias("p50_delay"),
        percentile(99).alias("p99_delay"),
    )


def _summarise_out_of_order(
    passages: DataFrame, allowed_lateness: timedelta
) -> DataFrame:
    """Count passages older than the maximum event time in earlier batches of the same feed."""
    batch_keys = ["producer_id", "batch_id"]
    batches = passages.groupBy(*batch_keys).agg(
        F.max("passed_at").alias("newest"), count("*").alias("n")
    )
    high_watermarks = with_running_aggregates(
        batches,
        ["producer_id"],
        ["batch_id"],
        front=RunningAggregate(F.max, "newest", "earlier"),
    )
    lag_seconds = seconds_between("passed_at", "front")
    return (
        salted_lookup(passages, high_watermarks, batch_keys, "inner", fact_count="n")
        .groupBy("producer_id")
        .agg(
            count_if(lag_seconds > 0).alias("n_out_of_order"),
            count_if(lag_seconds > allowed_lateness.total_seconds()).alias(
                "n_far_behind"
            ),
        )
    )


def summarise_lateness(passages: DataFrame, allowed_lateness: timedelta) -> DataFrame:
    """Summarise delays and out-of-order arrivals per feed against the allowed lateness."""
    timestamped = passages.dropna(subset=["passed_at", "sent_at"])
    report = _summarise_delays(timestamped, allowed_lateness).join(
        _summarise_out_of_order(timestamped, allowed_lateness), "producer_id"
    )
    return report.select(
        "producer_id",
        "n_rows",
        "n_early",
        "n_late",
        "n_out_of_order",
        "n_far_behind",
        "max_delay",
        "p50_delay",
        "p99_delay",
    )
