"""Late-data filtering and watermarking for passage streams."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, unix_micros

from pacegate.functions.times import SECOND, add_duration

# Default maximum delay between a reading's event time and its arrival time.
ALLOWED_LATENESS = timedelta(hours=24)


def watermark_delay(allowed_lateness: timedelta) -> timedelta:
    """Pad the inclusive lateness limit by a second, as Spark drops rows exactly on the watermark."""
    return allowed_lateness + SECOND


def is_on_time(arrival_col: str, allowed_lateness: timedelta) -> Column:
    """Check that a passage arrived within the allowed lateness, and not before its event time."""
    return col(arrival_col).between(
        col("passed_at"), add_duration("passed_at", allowed_lateness)
    )


def lateness_counts(arrival_col: str, allowed_lateness: timedelta) -> list[Column]:
    """Build aggregates that count kept passages, and dropped passages by reason."""
    on_time = is_on_time(arrival_col, allowed_lateness)
    # Spark's watermark starts at the epoch, so stateful operators treat anything older as late.
    at_or_before_epoch = unix_micros("passed_at") <= 0
    conditions = {
        "kept": on_time & ~at_or_before_epoch,
        "early": col(arrival_col) < col("passed_at"),
        "late": col(arrival_col) > add_duration("passed_at", allowed_lateness),
        "without_time": on_time.isNull(),
        "before_1970": on_time & at_or_before_epoch,
    }
    return [count_if(condition).alias(name) for name, condition in conditions.items()]


def punctual(
    passages: DataFrame, arrival_col: str, allowed_lateness: timedelta, name: str
) -> DataFrame:
    """Filter a stream to on-time passages and add a watermark that never drops them.

    Lateness is based on each row's arrival time rather than the watermark, so results do not
    depend on micro-batch boundaries. A clock that runs ahead cannot advance the watermark either.
    Kept and dropped counts are reported for each batch as observed metrics under ``name``.
    """
    delay = f"{watermark_delay(allowed_lateness) // SECOND} seconds"
    observed = passages.observe(name, *lateness_counts(arrival_col, allowed_lateness))
    return observed.filter(is_on_time(arrival_col, allowed_lateness)).withWatermark(
        "passed_at", delay
    )
