"""Violation counts over time: spikes, trends and the effect of holidays."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count_distinct,
    date_add,
    date_sub,
    explode,
    lag,
    lit,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from pacegate.functions.times import (
    HOUR,
    MINUTE,
    explode_calendar_periods,
    floor_time,
    to_micros,
)
from pacegate.operators.ordered import RunningAggregate, with_running_aggregates
from pacegate.records.entries import (
    AVERAGE,
    INSTANTANEOUS,
    select_non_null_entries,
    entry_count,
    type_count,
)

# A count is a spike when it exceeds this multiple of the previous count.
SPIKE_FACTOR = 2

TRAILING_HOURS = 10

# A holiday is compared with the same weekday up to this many weeks before and after it.
COMPARISON_WEEKS = 4


def is_spike(count: Column, previous_count: Column) -> Column:
    """Flag counts above ``SPIKE_FACTOR`` times the previous count, unless that is null or zero."""
    return coalesce(
        (previous_count > 0) & (count > SPIKE_FACTOR * previous_count), lit(False)
    )


def count_violations_by_period(
    violations: DataFrame, interval: timedelta, period_col: str
) -> DataFrame:
    """Count violations by start time per non-empty period, with its start in ``period_col``."""
    period_start = floor_time("timestamp_start", interval).alias(period_col)
    return violations.groupBy(period_start).agg(F.count("*").alias("n_violations"))


def count_violations_by_day(documents: DataFrame) -> DataFrame:
    """Count entries per ``violation_date``, omitting dates with no entries."""
    daily_counts = documents.groupBy("violation_date").agg(
        F.sum(entry_count()).alias("n_violations")
    )
    return daily_counts.filter(col("n_violations") > 0)


def detect_minute_spikes(documents: DataFrame) -> DataFrame:
    """Flag spikes by comparing each minute's count with the previous non-empty minute's."""
    minute_counts = count_violations_by_period(
        select_non_null_entries(documents, "timestamp_start"), MINUTE, "minute_start"
    )
    previous_row = RunningAggregate(F.max, struct(*minute_counts.columns), "earlier")
    previous_count = col("previous.n_violations")
    return with_running_aggregates(
        minute_counts, [], ["minute_start"], previous=previous_row
    ).select(
        *minute_counts.columns,
        previous_count.alias("previous_count"),
        is_spike(col("n_violations"), previous_count).alias("is_spike"),
    )


def detect_hourly_spikes(documents: DataFrame) -> DataFrame:
    """Flag spikes against the previous clock hour and add the rolling min, max and mean.

    Each count is exploded into every trailing window that contains it, which avoids a global sort.
    """
    hourly_counts = count_violations_by_period(
        select_non_null_entries(documents, "timestamp_start"), HOUR, "hour_start"
    )
    count = col("n_violations")
    lag_hours = col("age")
    target_hour = timestamp_micros(
        unix_micros("hour_start") + lag_hours * to_micros(HOUR)
    )
    current_count = F.max(when(lag_hours == 0, count))
    previous_count = F.max(when(lag_hours == 1, count).otherwise(0))
    return (
        hourly_counts.withColumn("age", explode(lit(list(range(TRAILING_HOURS)))))
        .groupBy(target_hour.alias("hour_start"))
        .agg(
            current_count.alias("n_violations"),
            previous_count.alias("previous_count"),
            is_spike(current_count, previous_count).alias("is_spike"),
            when(F.count("*") == TRAILING_HOURS, F.min(count))
            .otherwise(0)
            .alias("min_10h"),
            F.max(count).alias("max_10h"),
            (F.sum(count) / TRAILING_HOURS).alias("avg_10h"),
        )
        .dropna(subset="n_violations")
    )


def compute_violation_trends(documents: DataFrame) -> DataFrame:
    """Count violations and offenders per day, week and month, with the previous period's count."""
    document_counts = documents.select(
        "car_plate",
        "violation_date",
        entry_count().alias("n_violations"),
        type_count(INSTANTANEOUS).alias("n_instantaneous"),
        type_count(AVERAGE).alias("n_average"),
    )
    period_counts = (
        document_counts.filter(col("n_violations") > 0)
        .select("*", explode_calendar_periods("violation_date"))
        .groupBy("grain", "period_start")
        .agg(
            *[F.sum(name).alias(name) for name in document_counts.columns[2:]],
            count_distinct("car_plate").alias("n_vehicles"),
        )
    )
    grain_window = Window.partitionBy("grain").orderBy("period_start")
    grain = col("grain")
    previous_period_start = when(
        grain == "month", add_months("period_start", -1)
    ).otherwise(date_sub("period_start", when(grain == "week", 7).otherwise(1)))
    is_consecutive = lag("period_start").over(grain_window) == previous_period_start
    previous_count = when(
        is_consecutive, lag("n_violations").over(grain_window)
    ).otherwise(0)
    return period_counts.withColumn("previous_count", previous_count)


def holiday_effect(documents: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compare each holiday in the data's date range with nearby same-weekday non-holidays."""
    daily_counts = count_violations_by_day(documents).withColumnRenamed(
        "violation_date", "day"
    )
    date_range = daily_counts.agg(
        struct(F.min("day").alias("first"), F.max("day").alias("last"))
    ).scalar()
    holiday_dates = holidays.select("holiday_date").distinct()
    holiday_flags = holiday_dates.select(
        col("holiday_date").alias("day"), lit(True).alias("is_holiday")
    )

    week_offsets = range(-COMPARISON_WEEKS, COMPARISON_WEEKS + 1)
    comparison_day = explode(
        array(*[date_add("holiday_date", 7 * offset) for offset in week_offsets])
    )
    count = coalesce("n_violations", lit(0))
    holiday_count = F.max(when(col("day") == col("holiday_date"), count))
    baseline_count = when(col("is_holiday").isNull(), count)
    return (
        holiday_dates.withColumn("day", comparison_day)
        .filter(col("day").between(date_range["first"], date_range["last"]))
        .join(daily_counts, "day", "left")
        .join(holiday_flags, "day", "left")
        .groupBy("holiday_date")
        .agg(
            holiday_count.alias("n_violations"),
            F.count(baseline_count).alias("n_comparison_days"),
            avg(baseline_count).alias("usual_count"),
            try_divide(holiday_count, avg(baseline_count)).alias("lift"),
        )
        .dropna(subset="n_violations")
    )
