"""Date and time arithmetic in UTC, independent of the Spark session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    date_from_unix_date,
    expr,
    inline,
    lit,
    pmod,
    struct,
    substring,
    substring_index,
    timestamp_add,
    timestamp_micros,
    translate,
    trunc,
    unix_date,
    unix_micros,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def midnight(day: date) -> datetime:
    """Return the datetime at midnight UTC on ``day``."""
    return datetime(day.year, day.month, day.day, tzinfo=UTC)


def add_duration(time: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to ``time``, unaffected by daylight saving."""
    return timestamp_micros(unix_micros(time) + to_micros(duration))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return (unix_micros(end) - unix_micros(start)) / to_micros(SECOND)


def _floored_micros(time: Column | str, period: timedelta) -> Column:
    epoch_micros = unix_micros(time)
    return epoch_micros - pmod(epoch_micros, lit(to_micros(period)))


def floor_time(time: Column | str, period: timedelta) -> Column:
    """Truncate ``time`` to the start of its minute, hour or other ``period``."""
    return timestamp_micros(_floored_micros(time, period))


def period_number(time: Column | str, period: timedelta) -> Column:
    """Return the index of the ``period`` containing ``time``, counted from the Unix epoch."""
    return call_function("div", _floored_micros(time, period), lit(to_micros(period)))


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(time, DAY).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """Return the UTC hour of day, 0 to 23."""
    return pmod(period_number(time, HOUR), lit(24)).cast("int")


def date_start(day: Column | str) -> Column:
    """Convert a date column to a timestamp at midnight UTC."""
    return timestamp_micros(unix_date(day).cast("bigint") * to_micros(DAY))


def _to_utc_string(time: Column | str) -> Column:
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(time), epoch).cast("string")


def iso_text(time: Column | str) -> Column:
    """Format a timestamp as ISO 8601 in UTC, with microsecond precision and a Z suffix."""
    return concat(translate(_to_utc_string(time), " ", "T"), lit("Z"))


def clock_text(time: Column | str) -> Column:
    """Format the UTC time of day as HH:mm:ss."""
    return substring(substring_index(_to_utc_string(time), " ", -1), 1, 8)


def explode_calendar_periods(date_col: str) -> Column:
    """Generate a (grain, period_start) row for the day, week and month containing a date."""
    start_by_grain = {
        "day": col(date_col),
        "week": trunc(date_col, "week"),
        "month": trunc(date_col, "month"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in start_by_grain.items()
    ]
    return inline(array(*periods))
