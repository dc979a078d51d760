"""Violation hotspots by camera and hour.

Entries are aggregated by camera and hour first. This leaves at most one row per camera and clock
hour, however skewed the traffic is across cameras.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lag,
    struct,
    when,
)

from pacegate.functions.times import HOUR, floor_time, period_number, add_duration
from pacegate.operators.components import connected_components
from pacegate.records.entries import select_camera_entries
from pacegate.road.cameras import with_camera, with_segment
from pacegate.storage.files import checkpoint

CAMERA_HOUR_KEYS = ["camera_id", "hour_start"]

# A camera-hour is a hotspot when its violation count exceeds this threshold.
HOTSPOT_THRESHOLD = 5

# An hour is unusually busy when its count exceeds this multiple of the camera's mean count.
BUSY_FACTOR = 2


def _get_entries_with_hour(documents: DataFrame, cameras: DataFrame) -> DataFrame:
    entries = select_camera_entries(documents, cameras, "timestamp_start")
    return entries.withColumn("hour_start", floor_time("timestamp_start", HOUR))


def count_by_camera_hour(documents: DataFrame, cameras: DataFrame) -> DataFrame:
    """Count entries per known camera and clock hour, omitting empty hours."""
    grouped_entries = _get_entries_with_hour(documents, cameras).groupBy(
        *CAMERA_HOUR_KEYS
    )
    return grouped_entries.agg(count("*").alias("n_violations"))


def find_hotspots(
    documents: DataFrame, cameras: DataFrame, threshold: int
) -> DataFrame:
    """Return camera-hours with more than ``threshold`` entries, with vehicle count and location."""
    hourly_counts = (
        _get_entries_with_hour(documents, cameras)
        .groupBy(*CAMERA_HOUR_KEYS)
        .agg(
            count("*").alias("n_violations"),
            count_distinct("car_plate").alias("n_vehicles"),
        )
    )
    hotspots = hourly_counts.filter(col("n_violations") > threshold)
    return with_camera(hotspots, cameras, "latitude", "longitude")


def _with_run_id(hourly_counts: DataFrame) -> DataFrame:
    """Add ``run``, an id for each run of consecutive hours at a camera (gaps and islands)."""
    row_number = F.row_number().over(
        Window.partitionBy("camera_id").orderBy("hour_start")
    )
    offset = period_number("hour_start", HOUR) - row_number
    return hourly_counts.withColumn("run", struct("camera_id", offset.alias("offset")))


def _filter_rising_hours(hourly_counts: DataFrame) -> DataFrame:
    """Keep camera-hours whose count exceeds the previous clock hour's, added as ``before``."""
    camera_window = Window.partitionBy("camera_id").orderBy("hour_start")
    is_consecutive = lag("hour_start").over(camera_window) == add_duration(
        "hour_start", -HOUR
    )
    previous_count = when(
        is_consecutive, lag("n_violations").over(camera_window)
    ).otherwise(0)
    return hourly_counts.withColumn("before", previous_count).filter(
        col("n_violations") > col("before")
    )


def attribute_spikes_to_cameras(
    hourly_counts: DataFrame, road_hourly_counts: DataFrame
) -> DataFrame:
    """Return the cameras whose count rose in each road-wide spike, with their share of the rise."""
    spike_cols = ["hour_start", "n_violations", "previous_count"]
    rename_map = {"n_violations": "camera_count", "before": "camera_previous_count"}
    increase = col("camera_count") - col("camera_previous_count")
    share = increase / F.sum(increase).over(Window.partitionBy("hour_start"))
    return (
        _filter_rising_hours(hourly_counts)
        .withColumnsRenamed(rename_map)
        .join(road_hourly_counts.filter("is_spike"), "hour_start")
        .select(
            *spike_cols, "camera_id", *rename_map.values(), share.alias("share_of_rise")
        )
    )


def find_rising_runs(hourly_counts: DataFrame, min_hours: int = 2) -> DataFrame:
    """Find runs of consecutive hours in which a camera's count strictly increases."""
    return (
        _with_run_id(_filter_rising_hours(hourly_counts))
        .groupBy("camera_id", "run")
        .agg(
            F.min("hour_start").alias("first_hour"),
            F.max("hour_start").alias("last_hour"),
            count("*").alias("n_hours"),
            F.min("before").alias("base_count"),
            F.max("n_violations").alias("peak_count"),
        )
        .filter(col("n_hours") >= min_hours)
        .drop("run")
    )


def _link_adjacent_runs(busy_hours: DataFrame, cameras: DataFrame) -> DataFrame:
    """Build graph edges between runs at adjacent cameras that share an hour."""

    def select_endpoint_runs(endpoint: str, run_col: str) -> DataFrame:
        camera_id = col("camera_id").alias(f"camera_id_{endpoint}")
        return busy_hours.select(camera_id, "hour_start", col("run").alias(run_col))

    upstream_runs = with_segment(select_endpoint_runs("start", "node"), cameras)
    return upstream_runs.join(
        select_endpoint_runs("end", "neighbour"), ["camera_id_end", "hour_start"]
    )


def find_corridors(hourly_counts: DataFrame, cameras: DataFrame) -> DataFrame:
    """Find connected components of unusually busy camera-hours adjacent in position or time.

    Consecutive hours are merged into runs first, which makes the graph much smaller.
    """
    camera_window = Window.partitionBy("camera_id")
    n_hours = count("*").over(camera_window)
    total_violations = F.sum("n_violations").over(camera_window)
    flagged_hours = hourly_counts.withColumn(
        "is_busy", col("n_violations") * n_hours > BUSY_FACTOR * total_violations
    )
    busy_hours = checkpoint(_with_run_id(flagged_hours.filter("is_busy")))
    components = connected_components(
        _link_adjacent_runs(busy_hours, cameras)
    ).withColumnRenamed("node", "run")
    first_camera_hour = F.min(struct("hour_start", "camera_id"))
    return (
        with_camera(busy_hours, cameras, "position_km")
        .join(components, "run", "left")
        .groupBy(coalesce("component", "run").alias("corridor"))
        .agg(
            first_camera_hour["hour_start"].alias("first_hour"),
            first_camera_hour["camera_id"].alias("first_camera_id"),
            F.max("hour_start").alias("last_hour"),
            count("*").alias("n_camera_hours"),
            count_distinct("camera_id").alias("n_cameras"),
            F.sum("n_violations").alias("n_violations"),
            F.min("position_km").alias("from_km"),
            F.max("position_km").alias("to_km"),
        )
        .drop("corridor")
    )
