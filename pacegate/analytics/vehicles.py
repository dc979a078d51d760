"""Per-vehicle analytics: repeat offenders, trip sessionization and impossible travel detection."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lag, lit, struct

from pacegate.detection.readings import get_identified_readings, get_distinct_sightings
from pacegate.functions.speeds import distance_speed
from pacegate.functions.times import period_number, seconds_between
from pacegate.operators.joins import broadcast_if_small
from pacegate.operators.ordered import (
    RunningAggregate,
    dimension_with_running_aggregates,
    with_running_aggregates,
)
from pacegate.records.entries import FACT_COLUMNS, explode_entries
from pacegate.road.cameras import with_camera
from pacegate.storage.files import checkpoint

# A vehicle with more violations than this is a priority for enforcement.
REPEAT_THRESHOLD = 5

TRIP_GAP = timedelta(minutes=30)
MAX_POSSIBLE_SPEED = 300

# Sort order for each plate's passages.
_SIGHTING_COLUMNS = ["passed_at", "position_km", "camera_id"]


def rank_repeat_offenders(
    documents: DataFrame, threshold: int = REPEAT_THRESHOLD
) -> DataFrame:
    """Rank plates with more than ``threshold`` distinct violations. Ties share a ``priority_rank``.

    Ranks are computed over the distinct violation counts to avoid sorting the plates.
    """
    offenders = checkpoint(
        explode_entries(documents)
        .select("car_plate", *FACT_COLUMNS)
        .distinct()
        .groupBy("car_plate")
        .agg(
            count("*").alias("n_violations"),
            F.min("timestamp_start").alias("first_start"),
            F.max("timestamp_start").alias("last_start"),
            F.max("measured_speed").alias("max_speed"),
        )
        .filter(col("n_violations") > threshold)
    )
    histogram = offenders.groupBy("n_violations").count()
    ranks = dimension_with_running_aggregates(
        histogram, ["n_violations"], ahead=RunningAggregate(F.sum, "count", "later")
    )
    return offenders.join(
        broadcast_if_small(ranks, sized_like=histogram), "n_violations"
    ).select(*offenders.columns, (coalesce("ahead", lit(0)) + 1).alias("priority_rank"))


def detect_impossible_travel(
    passages: DataFrame, cameras: DataFrame, max_speed: float = MAX_POSSIBLE_SPEED
) -> DataFrame:
    """Find consecutive sightings of a plate that imply a speed above ``max_speed``."""
    sightings = with_camera(get_distinct_sightings(passages), cameras, "position_km")
    previous = RunningAggregate(F.max, struct(*_SIGHTING_COLUMNS), "earlier")
    sighting_pairs = with_running_aggregates(
        sightings, ["car_plate"], _SIGHTING_COLUMNS, previous=previous
    ).select(
        "car_plate",
        col("previous.camera_id").alias("from_camera_id"),
        col("previous.passed_at").alias("from_time"),
        col("camera_id").alias("to_camera_id"),
        col("passed_at").alias("to_time"),
        F.abs(col("position_km") - col("previous.position_km")).alias("distance_km"),
        seconds_between("previous.passed_at", "passed_at").alias("gap_seconds"),
    )
    return sighting_pairs.filter(
        col("distance_km") * 3600 > max_speed * col("gap_seconds")
    )


def sessionize_trips(
    passages: DataFrame, cameras: DataFrame, max_gap: timedelta = TRIP_GAP
) -> DataFrame:
    """Split each plate's passages into trips at gaps longer than ``max_gap`` and summarise them.

    Such a gap cannot fit inside a time bucket of length ``max_gap``. Passages are pre-aggregated by
    bucket, so the window sorts at most one row per bucket, however often a plate is read.
    """
    readings = get_identified_readings(passages).distinct()
    time_buckets = (
        with_camera(readings, cameras, "position_km", "speed_limit")
        .groupBy("car_plate", period_number("passed_at", max_gap).alias("period"))
        .agg(
            F.min(struct(*_SIGHTING_COLUMNS)).alias("first"),
            F.max(struct(*_SIGHTING_COLUMNS)).alias("last"),
            count("*").alias("n_passages"),
            F.max("speed_reading").alias("max_reading"),
            count_if(col("speed_reading") > col("speed_limit")).alias("n_speeding"),
        )
    )
    plate_window = Window.partitionBy("car_plate").orderBy("period")
    gap_seconds = seconds_between(
        lag("last.passed_at").over(plate_window), "first.passed_at"
    )
    first, last = F.min("first"), F.max("last")
    distance = last["position_km"] - first["position_km"]
    duration = seconds_between(first["passed_at"], last["passed_at"])
    return (
        time_buckets.withColumn("begins_trip", gap_seconds > max_gap.total_seconds())
        .withColumn("trip", count_if("begins_trip").over(plate_window))
        .groupBy("car_plate", "trip")
        .agg(
            first["passed_at"].alias("started_at"),
            last["passed_at"].alias("ended_at"),
            first["camera_id"].alias("first_camera_id"),
            last["camera_id"].alias("last_camera_id"),
            F.sum("n_passages").alias("n_passages"),
            distance.alias("distance_km"),
            distance_speed(distance, duration).alias("avg_speed"),
            F.max("max_reading").alias("max_reading"),
            F.sum("n_speeding").alias("n_speeding"),
        )
        .drop("trip")
    )
