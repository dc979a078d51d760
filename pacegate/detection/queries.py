"""Batch jobs that detect violations in archived passages.

``window_minutes`` is the maximum time between passages at consecutive cameras for a match.
``method`` sets how average speed is computed: the mean of two readings, or distance over time.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pacegate.detection import segments, traces
from pacegate.detection.readings import (
    MATCH_MINUTES,
    SIGHTING_KEYS,
    AverageMethod,
    Feeds,
    with_speeding_flag,
)
from pacegate.records.entries import (
    RECORD_KEY,
    VIOLATION_COLUMNS,
    daily_records,
    entry_count,
    with_violation_id,
    drop_entry_fields,
)
from pacegate.records.store import ViolationStore
from pacegate.sources.dataset import Dataset
from pacegate.storage.tables import OutputFolder


def flag_instant_speeding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every passage whose reading exceeds its camera's speed limit.

    No rows are dropped. Passages with an unknown camera or a missing reading are not flagged.
    """
    dataset = Dataset(spark, data_dir)
    flagged = with_speeding_flag(dataset.passages, dataset.cameras)
    return flagged.select(
        "event_id", *SIGHTING_KEYS, "speed_reading", "speed_limit", "is_speeding"
    )


def pair_passages_ab(
    spark: SparkSession, data_dir: str, *, window_minutes: float = MATCH_MINUTES
) -> DataFrame:
    """Join passages from feeds A and B and check their mean reading against the speed limit.

    Passages are not deduplicated, so duplicate passages produce duplicate pairs.
    """
    dataset = Dataset(spark, data_dir)
    window = timedelta(minutes=window_minutes)
    return traces.match_feed_pairs(
        Feeds.split(dataset.passages), dataset.cameras, window
    )


def trace_three_cameras(
    spark: SparkSession, data_dir: str, *, window_minutes: float = MATCH_MINUTES
) -> DataFrame:
    """Reconstruct every complete trace across feeds A, B and C with its five violation flags.

    The flags cover the three readings and the two segment means. Compliant traces are included.
    """
    dataset = Dataset(spark, data_dir)
    window = timedelta(minutes=window_minutes)
    return traces.traces(Feeds.split(dataset.passages), dataset.cameras, window)


def speeding_missed_by_traces(
    spark: SparkSession, data_dir: str, *, window_minutes: float = MATCH_MINUTES
) -> DataFrame:
    """List the speeding that the three-camera rule misses because the trace is incomplete."""
    dataset = Dataset(spark, data_dir)
    return traces.find_missed_speeding(
        dataset.passages, dataset.cameras, timedelta(minutes=window_minutes)
    )


def backfill_daily_records(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    window_minutes: float = MATCH_MINUTES,
    method: AverageMethod = "mean_speed",
) -> DataFrame:
    """Rebuild daily records from all archived passages, including late data; keep other dates."""
    dataset = Dataset(spark, data_dir)
    window = timedelta(minutes=window_minutes)
    violations = traces.violations(
        Feeds.split(dataset.passages), dataset.cameras, window, method
    )
    store = ViolationStore(OutputFolder(spark, output))
    store.replace_dates(daily_records(with_violation_id(violations.distinct())))
    return store.documents().select(
        *RECORD_KEY,
        entry_count().alias("n_violations"),
        drop_entry_fields("violation_id", "speed_limit"),
    )


def segment_traversals(
    spark: SparkSession, data_dir: str, *, window_minutes: float = MATCH_MINUTES
) -> DataFrame:
    """Compute travel times between adjacent cameras and flag speeding by distance over time.

    A complete trace is not required, and readings are deduplicated.
    """
    dataset = Dataset(spark, data_dir)
    window = timedelta(minutes=window_minutes)
    return segments.traversals(dataset.passages, dataset.cameras, window).select(
        *segments.TRAVERSAL_KEYS,
        "travel_seconds",
        "mean_speed",
        "distance_speed",
        "speed_limit",
        (col("distance_speed") > col("speed_limit")).alias("is_violation"),
    )


def detect_violations_any_rule(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    window_minutes: float = MATCH_MINUTES,
    method: AverageMethod = "mean_speed",
) -> DataFrame:
    """Store all instantaneous and average-speed violations for a road with any number of cameras.

    Overwrites the ``road_violations`` table, which is partitioned by date.
    """
    dataset = Dataset(spark, data_dir)
    window = timedelta(minutes=window_minutes)
    detected = segments.violations(
        segments.filter_finite_readings(dataset.passages),
        dataset.cameras,
        window,
        method,
    )
    violations = with_violation_id(detected).select(*VIOLATION_COLUMNS)
    sort_columns = ["car_plate", "timestamp_start"]
    return OutputFolder(spark, output).save(
        "road_violations", violations, "violation_date", sort_columns
    )


def compare_average_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per segment how often the mean of two readings and distance over time disagree."""
    dataset = Dataset(spark, data_dir)
    return segments.compare_averaging_methods(dataset.passages, dataset.cameras)


def wrong_order_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sightings in reverse camera order, which indicate clock errors or wrong-way travel."""
    dataset = Dataset(spark, data_dir)
    return segments.find_wrong_order_pairs(dataset.passages, dataset.cameras)


def camera_braking_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles that slow down at the cameras and speed between them.

    A traversal is evasive if both readings are within the limit but its distance over time is not.
    """
    dataset = Dataset(spark, data_dir)
    return segments.find_braking_vehicles(dataset.passages, dataset.cameras)
