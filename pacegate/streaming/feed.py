"""Streaming jobs that consume the violation feed.

The feed resends the whole document whenever an entry is added, with unbounded lateness. These
jobs therefore use no watermark, so duplicates are detected however late they arrive.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from pacegate.analytics import panels
from pacegate.analytics.hotspots import CAMERA_HOUR_KEYS
from pacegate.functions.times import HOUR, floor_time, utc_date
from pacegate.records.entries import recording_field
from pacegate.road.cameras import with_camera
from pacegate.storage.tables import Table
from pacegate.streaming.sinks import CrossBatchState, batch_sink, write_batch_part

POINTS_SCHEMA = "timestamp_start TIMESTAMP, violation_id STRING, measured_speed DOUBLE"
COUNT_PANEL_SCHEMA = (
    "minute_start TIMESTAMP, n_violations BIGINT, weight DOUBLE, is_min BOOLEAN, is_max BOOLEAN, "
    "avg_count DOUBLE, is_spike BOOLEAN"
)
SPEED_PANEL_SCHEMA = (
    "seq INT, violation_id STRING, timestamp_start TIMESTAMP, measured_speed DOUBLE, "
    "rolling_mean DOUBLE, band STRING, anomaly STRING, is_min BOOLEAN, is_max BOOLEAN, "
    "avg_speed DOUBLE, p50 DOUBLE, p75 DOUBLE, p90 DOUBLE"
)
DELIVERED_SCHEMA = (
    "violation_id STRING, msg_id BIGINT, car_plate STRING, violation_type STRING, "
    "timestamp_start TIMESTAMP, measured_speed DOUBLE"
)
FLAGS_SCHEMA = "car_plate STRING, flagged_msg_id BIGINT, flagged_at TIMESTAMP"
COUNTS_SCHEMA = "car_plate STRING, n_violations BIGINT"

_ARRIVAL_ORDER = ["received_at", "msg_id", "entry_no"]

Transform = Callable[[DataFrame], DataFrame]


def among_latest_speeds(points: DataFrame) -> DataFrame:
    """Return the latest distinct points for the speed panel. Older points can never reappear."""
    return panels.get_latest_speeds(points.distinct())


def panel_sink(
    entries: DataFrame,
    select_points: Transform,
    build_panel: Transform,
    state: CrossBatchState,
    panel: Table,
) -> DataStreamWriter:
    """Rebuild a panel on each micro-batch, keeping only the ``select_points`` output in state."""

    def refresh_panel(batch_df: DataFrame, batch_id: int) -> None:
        panel.replace(
            build_panel(
                state.save(
                    select_points(batch_df.union(state.before(batch_id))), batch_id
                )
            )
        )

    return batch_sink(entries.select(*panels.POINT_COLUMNS), refresh_panel)


def _aggregate_occurrences(
    entries: DataFrame, keys: list[str], *columns: str
) -> DataFrame:
    """Compute each key's ``first`` entry, count ``n`` and ``is_new`` flag, for update mode.

    ``dropDuplicates`` would keep an arbitrary entry within a micro-batch. An aggregation picks
    the earliest and combines duplicates before the shuffle. A key is new if it has appeared in
    only one micro-batch, as determined by the batch timestamp.
    """
    return (
        entries.withColumn("batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(
            F.min(struct(*_ARRIVAL_ORDER, *columns)).alias("first"),
            count("*").alias("n"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )


def dedupe_sink(entries: DataFrame, table: Table) -> DataStreamWriter:
    """Deduplicate entries by violation ID and append the first occurrence of each."""
    value_columns = ["car_plate", "violation_type", "timestamp_start", "measured_speed"]
    occurrences = _aggregate_occurrences(
        entries.dropna(subset="violation_id"), ["violation_id"], *value_columns
    )
    new_violations = occurrences.filter("is_new").select("violation_id", "first.*")
    return batch_sink(new_violations, partial(write_batch_part, table), "update")


def hourly_counts(entries: DataFrame, cameras: DataFrame, threshold: int) -> DataFrame:
    """Return the running count of distinct violations per known camera and hour."""
    violations = entries.select(
        "violation_id",
        "timestamp_start",
        recording_field("camera_id").alias("camera_id"),
    )
    return (
        with_camera(violations, cameras)
        .dropDuplicates()
        .withColumn("hour_start", floor_time("timestamp_start", HOUR))
        .groupBy(*CAMERA_HOUR_KEYS)
        .agg(
            count("*").alias("n_violations"),
            (count("*") > threshold).alias("is_hotspot"),
        )
        .withColumn("hour_date", utc_date("hour_start"))
    )


def _find_threshold_crossings(
    new_violations: DataFrame, totals: DataFrame, threshold: int
) -> DataFrame:
    """Find the message that first takes each plate's violation count above ``threshold``.

    Only a plate's first ``threshold + 1`` new violations need to be checked.
    """
    arrival_rank = row_number().over(
        Window.partitionBy("car_plate").orderBy(*_ARRIVAL_ORDER)
    )
    previous_count = col("n_violations") - col("count")
    return (
        new_violations.withColumn("place", arrival_rank)
        .filter(col("place") <= threshold + 1)
        .join(
            totals.join(new_violations.groupBy("car_plate").count(), "car_plate"),
            "car_plate",
        )
        .filter(previous_count + col("place") == threshold + 1)
        .select(
            "car_plate",
            col("msg_id").alias("flagged_msg_id"),
            col("received_at").alias("flagged_at"),
        )
    )


def offender_sink(
    entries: DataFrame, threshold: int, flags_table: Table, counts_table: Table
) -> DataStreamWriter:
    """Count distinct violations per plate in state and write updates for those above ``threshold``.

    The stream is limited to one aggregation, so it combines two kinds of group: one per
    violation to find its first message, and one per plate, with a null violation ID, to count
    distinct violations.
    """
    keys = ["car_plate", "violation_id"]
    valid_entries = entries.select(*keys, *_ARRIVAL_ORDER).dropna(subset=keys)
    plate_entries = valid_entries.dropDuplicates(keys).withColumn(
        "violation_id", lit(None).cast("string")
    )
    is_total = col("violation_id").isNull()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals = batch_df.filter(is_total).select(
            "car_plate", col("n").alias("n_violations")
        )
        new_violations = batch_df.filter(~is_total).select("car_plate", "first.*")
        write_batch_part(counts_table, totals, batch_id)
        write_batch_part(
            flags_table,
            _find_threshold_crossings(new_violations, totals, threshold),
            batch_id,
        )

    should_emit = when(is_total, col("n") > threshold).otherwise(col("is_new"))
    return batch_sink(
        _aggregate_occurrences(valid_entries.union(plate_entries), keys).filter(
            should_emit
        ),
        write_batch,
        "update",
    )
