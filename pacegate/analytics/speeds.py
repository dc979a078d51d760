"""Speed distributions by day, camera and hour, and rolling anomaly detection."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    explode,
    floor,
    lag,
    max_by,
    min_by,
    sequence,
    stddev_pop,
    try_divide,
    weekday,
    when,
)

from pacegate.functions.speeds import (
    HIGH_SPEED,
    LOW_SPEED,
    ROLLING_ROWS,
    finite,
    classify_speed_anomaly,
)
from pacegate.functions.times import HOUR, floor_time, utc_date, utc_hour
from pacegate.operators.ordered import with_row_numbers
from pacegate.operators.percentiles import mean, percentiles, rank_values, row_count
from pacegate.records.entries import select_camera_entries, select_non_null_entries
from pacegate.road.cameras import with_camera

# Rows per chunk when the full history is partitioned for the rolling window.
CHUNK_ROWS = 10_000

MIN_HOURS_FOR_CORRELATION = 3

_TIMED_SPEED_COLUMNS = ["timestamp_start", "measured_speed"]


def summarise_by_day(documents: DataFrame) -> DataFrame:
    """Compute daily min and max speeds with first occurrence, mean, percentiles and band counts."""
    speed = col("value")
    ranked = rank_values(
        select_non_null_entries(documents, *_TIMED_SPEED_COLUMNS),
        ["violation_date"],
        "measured_speed",
        F.min("timestamp_start").alias("first_at"),
    )
    return ranked.groupBy("violation_date").agg(
        row_count().alias("n_violations"),
        F.min(speed).alias("min_speed"),
        min_by("first_at", speed).alias("min_at"),
        F.max(speed).alias("max_speed"),
        max_by("first_at", speed).alias("max_at"),
        mean().alias("avg_speed"),
        *percentiles(50, 75, 90),
        row_count(speed > HIGH_SPEED).alias("n_high"),
        row_count(speed < LOW_SPEED).alias("n_low"),
    )


def summarise_by_camera(passages: DataFrame, cameras: DataFrame) -> DataFrame:
    """Summarise the distribution of all finite readings at each known camera."""
    readings = passages.select(
        "camera_id", finite("speed_reading").alias("speed")
    ).dropna()
    summary = (
        rank_values(readings, ["camera_id"], "speed")
        .groupBy("camera_id")
        .agg(
            row_count().alias("n_readings"),
            F.min("value").alias("min_speed"),
            mean().alias("avg_speed"),
            F.max("value").alias("max_speed"),
            *percentiles(50, 75, 90),
        )
    )
    summary_with_limit = with_camera(summary, cameras, "speed_limit")
    return summary_with_limit.select("camera_id", "speed_limit", *summary.columns[1:])


def summarise_by_hour_of_week(documents: DataFrame) -> DataFrame:
    """Summarise violation counts and speeds by UTC weekday and hour of day."""
    time_columns = {
        "iso_weekday": weekday(utc_date("timestamp_start")) + 1,
        "start_hour": utc_hour("timestamp_start"),
    }
    entries = select_non_null_entries(documents, *_TIMED_SPEED_COLUMNS).withColumns(
        time_columns
    )
    ranked = rank_values(entries, list(time_columns), "measured_speed")
    total = ranked.agg(row_count()).scalar()
    return ranked.groupBy(*time_columns).agg(
        row_count().alias("n_violations"),
        (row_count() / total).alias("violation_share"),
        row_count(col("value") > HIGH_SPEED).alias("n_high"),
        mean().alias("avg_speed"),
        *percentiles(90),
    )


def correlate_speed_with_count(documents: DataFrame, cameras: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of hourly violation count and p90 speed for each camera."""

    def has_variance(column: str) -> Column:
        return F.min(column) < F.max(column)

    entries = select_camera_entries(documents, cameras, *_TIMED_SPEED_COLUMNS)
    group_keys = ["camera_id", "hour_start"]
    entries_with_hour = entries.withColumn(
        "hour_start", floor_time("timestamp_start", HOUR)
    )
    hourly_stats = (
        rank_values(entries_with_hour, group_keys, "measured_speed")
        .groupBy(*group_keys)
        .agg(row_count().alias("n"), *percentiles(90))
    )
    is_defined = (
        (count("*") >= MIN_HOURS_FOR_CORRELATION)
        & has_variance("n")
        & has_variance("p90")
    )
    pearson = try_divide(covar_pop("n", "p90"), stddev_pop("n") * stddev_pop("p90"))
    return hourly_stats.groupBy("camera_id").agg(
        count("*").alias("n_hours"),
        avg("n").alias("avg_count"),
        avg("p90").alias("avg_p90"),
        when(is_defined, pearson).alias("correlation"),
    )


def with_rolling_anomaly(series: DataFrame, window_spec: WindowSpec) -> DataFrame:
    """Add ``rolling_mean`` and ``anomaly`` to speeds numbered by ``seq``.

    ``anomaly`` is null until a full window of rows precedes the current one.
    """
    rolling_mean = avg("measured_speed").over(
        window_spec.rowsBetween(1 - ROLLING_ROWS, 0)
    )
    anomaly = classify_speed_anomaly(
        col("measured_speed"), lag("rolling_mean").over(window_spec)
    )
    return series.withColumn("rolling_mean", rolling_mean).withColumn(
        "anomaly", when(col("seq") > ROLLING_ROWS, anomaly)
    )


def detect_rolling_anomalies(documents: DataFrame) -> DataFrame:
    """Detect rolling anomalies across all timestamped speeds as a single series.

    The series is partitioned into equal-sized chunks. Each chunk also includes the trailing rows
    of the previous one, so that windows are complete at chunk boundaries.
    """
    output_columns = ["doc_id", "entry_no", "seq", *_TIMED_SPEED_COLUMNS]
    entries = select_non_null_entries(documents, *_TIMED_SPEED_COLUMNS).select(
        "doc_id", "entry_no", *_TIMED_SPEED_COLUMNS
    )
    series = with_row_numbers(entries, ["timestamp_start", "doc_id", "entry_no"], "seq")
    primary_chunk = floor(col("seq") / CHUNK_ROWS)
    last_chunk = floor((col("seq") + ROLLING_ROWS) / CHUNK_ROWS)
    chunks = series.withColumn("chunk", explode(sequence(primary_chunk, last_chunk)))
    flagged = with_rolling_anomaly(chunks, Window.partitionBy("chunk").orderBy("seq"))
    return flagged.filter(col("chunk") == primary_chunk).select(
        *output_columns, "rolling_mean", "anomaly"
    )
