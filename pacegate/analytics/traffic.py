"""Camera and segment metrics: travel times, speeding rates and outages."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lag, lit, when

from pacegate.detection.readings import (
    MATCH_WINDOW,
    select_readings,
    get_distinct_sightings,
    with_speeding_flag,
)
from pacegate.detection.segments import SEGMENT_KEYS, filter_finite_readings
from pacegate.functions.times import HOUR, period_number, seconds_between, utc_date
from pacegate.operators.intervals import with_next_time
from pacegate.operators.ordered import with_row_numbers
from pacegate.operators.percentiles import percentile, rank_values, row_count
from pacegate.road.cameras import with_camera, with_segment


def compute_travel_times(
    passages: DataFrame, cameras: DataFrame, window: timedelta = MATCH_WINDOW
) -> DataFrame:
    """Compute the match rate within ``window`` and travel time percentiles per segment and day."""
    sightings = get_distinct_sightings(passages)
    start_sightings = with_segment(
        sightings.withColumnRenamed("camera_id", "camera_id_start"), cameras
    )
    end_sightings = sightings.withColumnRenamed("camera_id", "camera_id_end")
    traversals = with_next_time(
        start_sightings,
        end_sightings,
        ["car_plate", "camera_id_end"],
        "passed_at",
        window,
        "left_at",
    ).withColumn("travel_date", utc_date("passed_at"))
    group_keys = [*SEGMENT_KEYS, "travel_date"]
    n_matched = row_count(col("value").isNotNull())
    return (
        rank_values(traversals, group_keys, seconds_between("passed_at", "left_at"))
        .groupBy(*group_keys)
        .agg(
            row_count().alias("n_entered"),
            n_matched.alias("n_matched"),
            (n_matched / row_count()).alias("match_rate"),
            percentile(50).alias("p50_seconds"),
            percentile(90).alias("p90_seconds"),
        )
    )


def compute_violation_rates(passages: DataFrame, cameras: DataFrame) -> DataFrame:
    """Rank all cameras by the share of their distinct readings that exceed the speed limit."""
    count_exprs = {
        "n_passages": F.sum("n"),
        "n_speeding": F.sum("n_fast"),
        "n_vehicles": count("car_plate"),
        "n_speeding_vehicles": count(when(col("n_fast") > 0, col("car_plate"))),
    }
    traffic_counts = (
        with_speeding_flag(
            select_readings(filter_finite_readings(passages)).distinct(),
            cameras,
            "inner",
        )
        .groupBy("camera_id", "car_plate")
        .agg(count("*").alias("n"), count_if("is_speeding").alias("n_fast"))
        .groupBy("camera_id")
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    )
    speeding_share = col("n_speeding") / col("n_passages")
    camera_stats = cameras.join(traffic_counts, "camera_id", "left").select(
        "camera_id",
        "position_km",
        "speed_limit",
        *[coalesce(name, lit(0)).alias(name) for name in count_exprs],
        speeding_share.alias("speeding_share"),
        coalesce(-speeding_share, lit(1.0)).alias("highest_first"),
    )
    ranked = with_row_numbers(camera_stats, ["highest_first", "camera_id"], "risk_rank")
    return ranked.withColumn("risk_rank", col("risk_rank").cast("int")).drop(
        "highest_first"
    )


def find_passage_gaps(
    passages: DataFrame, cameras: DataFrame, gap_threshold: timedelta = HOUR
) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` between consecutive passages at each known camera.

    Such a gap cannot fit inside a time bucket of that length, so only the first and last
    timestamps of each bucket need to be sorted.
    """
    time_buckets = (
        passages.dropna(subset=["camera_id", "passed_at"])
        .groupBy("camera_id", period_number("passed_at", gap_threshold))
        .agg(F.min("passed_at").alias("silent_until"), F.max("passed_at").alias("last"))
    )
    previous_passed_at = lag("last").over(
        Window.partitionBy("camera_id").orderBy("last")
    )
    return (
        with_camera(time_buckets, cameras)
        .select("camera_id", previous_passed_at.alias("silent_from"), "silent_until")
        .withColumn("silent_seconds", seconds_between("silent_from", "silent_until"))
        .filter(col("silent_seconds") > gap_threshold.total_seconds())
    )
