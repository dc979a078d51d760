"""Segment-based detection: any reading or segment average above the limit is a violation.

A *traversal* is a plate seen at a segment's start camera and, strictly later but within the
matching window, at its end camera. All matching combinations of readings are included.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from pacegate.detection.readings import (
    MATCH_WINDOW,
    AverageMethod,
    average,
    get_identified_readings,
    instantaneous,
    get_distinct_sightings,
    speeding,
    select_violations,
)
from pacegate.functions.speeds import distance_speed, finite, mean_speed
from pacegate.functions.times import seconds_between
from pacegate.operators.intervals import TimeBounds, interval_join
from pacegate.road.cameras import with_segment

SEGMENT_KEYS = ["camera_id_start", "camera_id_end"]
TRAVERSAL_KEYS = ["car_plate", *SEGMENT_KEYS, "timestamp_start", "timestamp_end"]


def _join_adjacent_cameras(
    df: DataFrame, cameras: DataFrame, bounds: TimeBounds
) -> DataFrame:
    """Pair each row with the same plate's rows at the next camera, in a single self-join."""

    def with_suffix(suffix: str) -> DataFrame:
        aliases = {
            "camera_id": "camera_id",
            "passed_at": "timestamp",
            "speed_reading": "speed",
        }
        return df.withColumnsRenamed(
            {old: f"{new}_{suffix}" for old, new in aliases.items()}
        )

    join_keys = ["car_plate", "camera_id_end"]
    start_df = with_segment(with_suffix("start"), cameras)
    return interval_join(
        start_df,
        with_suffix("end"),
        join_keys,
        "timestamp_start",
        "timestamp_end",
        bounds,
    )


def filter_finite_readings(passages: DataFrame) -> DataFrame:
    """Return the passages that have a finite speed reading."""
    return passages.filter(finite("speed_reading").isNotNull())


def traversals(
    passages: DataFrame, cameras: DataFrame, window: timedelta = MATCH_WINDOW
) -> DataFrame:
    """Build one row per traversal from deduplicated readings, averaging speed by both methods."""
    joined = _join_adjacent_cameras(
        get_identified_readings(passages).dropDuplicates(),
        cameras,
        TimeBounds(after=window),
    )
    travel_seconds = seconds_between("timestamp_start", "timestamp_end")
    return joined.withColumns(
        {
            "travel_seconds": travel_seconds,
            "mean_speed": mean_speed(col("speed_start"), col("speed_end")),
            "distance_speed": distance_speed(col("length_km"), travel_seconds),
        }
    )


def violations(
    passages: DataFrame,
    cameras: DataFrame,
    window: timedelta = MATCH_WINDOW,
    method: AverageMethod = "mean_speed",
) -> DataFrame:
    """Return distinct readings and traversals above the limit, averaging speed by ``method``."""
    instant_violations = select_violations(
        speeding(passages, cameras),
        instantaneous("camera_id", "passed_at", "speed_reading", "speed_limit"),
    )
    if method == "distance_speed":
        # Nulling the readings makes each traversal a unique violation, so no distinct() is needed.
        passages = passages.withColumn("speed_reading", lit(None).cast("double"))
    average_violations = select_violations(
        traversals(passages, cameras, window), average(col(method), "speed_limit")
    )
    return instant_violations.union(
        average_violations
        if method == "distance_speed"
        else average_violations.distinct()
    )


def compare_averaging_methods(passages: DataFrame, cameras: DataFrame) -> DataFrame:
    """Compare how often the two averaging methods detect a violation on each segment."""
    is_mean_violation = col("mean_speed") > col("speed_limit")
    is_distance_violation = col("distance_speed") > col("speed_limit")
    return (
        traversals(filter_finite_readings(passages), cameras)
        .groupBy(*SEGMENT_KEYS)
        .agg(
            count("*").alias("n_traversals"),
            count_if(is_mean_violation & is_distance_violation).alias("n_both"),
            count_if(is_mean_violation & ~is_distance_violation).alias("n_mean_only"),
            count_if(~is_mean_violation & is_distance_violation).alias(
                "n_distance_only"
            ),
            count_if(~is_mean_violation & ~is_distance_violation).alias("n_neither"),
            avg("mean_speed").alias("avg_mean_speed"),
            avg("distance_speed").alias("avg_distance_speed"),
        )
    )


def find_braking_vehicles(passages: DataFrame, cameras: DataFrame) -> DataFrame:
    """Find plates with a traversal within the limit at both cameras but above it between them."""
    is_evasive = (
        (col("speed_start") <= col("start_speed_limit"))
        & (col("speed_end") <= col("speed_limit"))
        & (col("distance_speed") > col("speed_limit"))
    )
    return (
        traversals(filter_finite_readings(passages), cameras)
        .groupBy("car_plate")
        .agg(
            count("*").alias("n_traversals"),
            count_if(is_evasive).alias("n_evasive"),
            (count_if(is_evasive) / count("*")).alias("evasive_share"),
            F.max(when(is_evasive, col("distance_speed"))).alias("max_distance_speed"),
        )
        .filter(col("n_evasive") > 0)
    )


def find_wrong_order_pairs(
    passages: DataFrame, cameras: DataFrame, window: timedelta = MATCH_WINDOW
) -> DataFrame:
    """Find segment-end sightings at, or up to ``window`` before, a segment-start sighting."""
    bounds = TimeBounds(before=window, same_instant=True)
    return _join_adjacent_cameras(
        get_distinct_sightings(passages), cameras, bounds
    ).select(
        *TRAVERSAL_KEYS,
        seconds_between("timestamp_end", "timestamp_start").alias("seconds_early"),
    )
