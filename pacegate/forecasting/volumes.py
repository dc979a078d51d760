"""Forecast violation counts.

The whole road's daily total is modelled as a recent level, times a weekday factor, times a
holiday lift. It is then allocated to cameras or hours. This pooling keeps the forecast stable
for low-volume cameras, where a per-camera model would mostly fit noise.

Training uses the full history before the cutoff. Factors and lifts are relative to the local
level, so years with much less traffic still contribute. Levels and shares use exponential decay.
"""

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_diff,
    explode,
    lit,
    percentile,
    sequence,
    sqrt,
    timestamp_micros,
    try_divide,
    unix_micros,
    weekday,
    when,
    zeroifnull,
)

from pacegate.analytics.counts import count_violations_by_period
from pacegate.functions.times import HOUR, date_start, to_micros, utc_date, utc_hour
from pacegate.records.entries import select_camera_entries, select_non_null_entries
from pacegate.storage.files import checkpoint

log = logging.getLogger(__name__)

# Days above OUTLIER_FACTOR * weekday median + OUTLIER_SLACK are excluded from training.
OUTLIER_FACTOR = 3
OUTLIER_SLACK = 10

# Weeks on either side of a day in the rolling median. The rolling level uses half as many.
NEARBY_WEEKS = 4

# Half-lives, in days, of the exponential decay applied to the level and to the shares.
LEVEL_HALF_LIFE = 14
SHARE_HALF_LIFE = 365

# Prior strength: at this many violations, the weekday and pooled hourly profiles weigh the same.
PROFILE_PRIOR = 1000


@dataclass(frozen=True)
class ForecastPeriod:
    """The date range to forecast, starting at ``cutoff``."""

    cutoff: date
    horizon_days: int = 14

    @property
    def last_day(self) -> date:
        """The last day of the forecast period, inclusive."""
        return self.cutoff + timedelta(days=self.horizon_days - 1)

    def day_in_last_week(self, date_col: str) -> Column:
        """Return the date with the same weekday in the week before the cutoff."""
        return date_add(lit(self.cutoff), date_diff(date_col, lit(self.cutoff)) % 7 - 7)


def _apply_time_decay(value: Column, half_life: int) -> Column:
    """Decay a value exponentially by age, returning null for days excluded from training."""
    return when(col("is_learnt"), value * F.pow(2.0, col("offset") / half_life))


def _compute_daily_totals(
    counts: DataFrame, holidays: DataFrame, period: ForecastPeriod
) -> DataFrame:
    """Return one row per day from the first count to the period's end, with pre-cutoff totals."""
    offset = date_diff("day", lit(period.cutoff)).alias("offset")
    totals = (
        counts.filter(col("day") < period.cutoff)
        .groupBy(offset)
        .agg(F.sum("n").alias("n"))
    )
    min_offset = totals.agg(F.min("offset")).first()[0] or 0
    holiday_flags = holidays.select(
        col("holiday_date").alias("day"), lit(True).alias("is_holiday")
    )
    return (
        counts.sparkSession.range(min_offset, period.horizon_days, numPartitions=1)
        .select(col("id").cast("int").alias("offset"))
        .withColumn("day", date_add(lit(period.cutoff), col("offset")))
        .join(totals, "offset", "left")
        .join(holiday_flags.distinct(), "day", "left")
        .fillna({"n": 0, "is_holiday": False})
        .withColumn("weekday", weekday("day"))
    )


def build_road_calendar(
    counts: DataFrame, holidays: DataFrame, period: ForecastPeriod
) -> DataFrame:
    """Compute each day's ``expected`` total at the current level and its time-decay ``weight``.

    ``counts`` may have any number of (day, n) rows per day. Windows run over one row per day.
    """
    daily_total = col("n")
    is_past = col("offset") < 0
    is_holiday = col("is_holiday")
    is_training_day = col("is_learnt")
    weekday_factor = col("factor")
    weekday_window = Window.partitionBy("weekday")
    global_window = Window.partitionBy()
    median_window = weekday_window.orderBy("offset").rowsBetween(
        -NEARBY_WEEKS, NEARBY_WEEKS
    )
    half_window_days = 7 * NEARBY_WEEKS // 2
    level_window = Window.orderBy("offset").rowsBetween(
        -half_window_days, half_window_days
    )

    def ratio_of_sums(
        numerator: Column, denominator: Column, window: WindowSpec
    ) -> Column:
        return try_divide(
            F.sum(numerator).over(window), F.sum(denominator).over(window)
        )

    def estimate_factor(
        condition: Column, expected: Column, window: WindowSpec
    ) -> Column:
        return coalesce(
            ratio_of_sums(
                when(condition, daily_total), when(condition, expected), window
            ),
            lit(1.0),
        )

    is_past_non_holiday = is_past & ~is_holiday
    median = percentile(when(is_past_non_holiday, daily_total), 0.5).over(median_window)
    holiday_lift = estimate_factor(
        is_past & is_holiday, col("level") * weekday_factor, global_window
    )
    current_level = ratio_of_sums(
        _apply_time_decay(daily_total, LEVEL_HALF_LIFE),
        _apply_time_decay(weekday_factor, LEVEL_HALF_LIFE),
        global_window,
    )
    return (
        _compute_daily_totals(counts, holidays, period)
        .coalesce(1)
        .withColumn(
            "is_learnt",
            is_past_non_holiday
            & (daily_total <= OUTLIER_FACTOR * median + OUTLIER_SLACK),
        )
        .withColumn("level", avg(when(is_training_day, daily_total)).over(level_window))
        .withColumn(
            "factor", estimate_factor(is_training_day, col("level"), weekday_window)
        )
        .withColumn(
            "expected",
            current_level
            * weekday_factor
            * when(is_holiday, holiday_lift).otherwise(1.0),
        )
        .withColumn("weight", _apply_time_decay(lit(1.0), SHARE_HALF_LIFE))
        .select("day", "weekday", "n", "expected", "weight")
    )


def _with_actuals_and_baseline(
    forecast: DataFrame, counts: DataFrame, join_key: str, period: ForecastPeriod
) -> DataFrame:
    """Add actuals and a seasonal naive baseline that repeats the last week before the cutoff."""
    baseline = counts.select(
        join_key, col("day").alias("repeated_day"), col("n").alias("baseline")
    )
    return (
        forecast.join(
            counts.withColumnRenamed("n", "actual"), [join_key, "day"], "left"
        )
        .withColumn("repeated_day", period.day_in_last_week("day"))
        .join(baseline, [join_key, "repeated_day"], "left")
        .fillna({"actual": 0, "baseline": 0, "forecast": 0.0})
    )


def forecast_daily_by_camera(
    documents: DataFrame,
    cameras: DataFrame,
    holidays: DataFrame,
    period: ForecastPeriod,
) -> DataFrame:
    """Forecast each camera's daily violations from its share of the road's total."""
    counts = checkpoint(
        select_camera_entries(documents, cameras)
        .groupBy("camera_id", col("violation_date").alias("day"))
        .agg(count("*").alias("n"))
    )
    calendar = checkpoint(build_road_calendar(counts, holidays, period))
    weighted_sum = F.sum(col("n") * col("weight"))
    camera_shares = (
        counts.join(calendar.select("day", "weight"), "day")
        .groupBy("camera_id")
        .agg(
            try_divide(weighted_sum, calendar.agg(weighted_sum).scalar()).alias("share")
        )
    )
    forecast_days = explode(sequence(lit(period.cutoff), lit(period.last_day)))
    forecast = (
        cameras.join(camera_shares, "camera_id", "left")
        .withColumn("day", forecast_days)
        .join(calendar, "day")
        .select("camera_id", "day", (col("expected") * col("share")).alias("forecast"))
    )
    return _with_actuals_and_baseline(forecast, counts, "camera_id", period).select(
        "camera_id", col("day").alias("forecast_date"), "actual", "baseline", "forecast"
    )


def forecast_hourly_for_road(
    documents: DataFrame, holidays: DataFrame, period: ForecastPeriod
) -> DataFrame:
    """Forecast the road's hourly violations from each hour's share of its weekday's total."""
    hourly_counts = count_violations_by_period(
        select_non_null_entries(documents, "timestamp_start"), HOUR, "hour_start"
    )
    counts = checkpoint(
        hourly_counts.select(
            utc_date("hour_start").alias("day"),
            utc_hour("hour_start").alias("hour"),
            col("n_violations").alias("n"),
        )
    )
    calendar = checkpoint(build_road_calendar(counts, holidays, period))
    weighted_counts = (
        counts.join(calendar.select("day", "weekday", "weight"), "day")
        .groupBy("weekday", "hour")
        .agg(F.sum(col("n") * col("weight")).alias("n"))
    )

    def sum_counts_by(*keys: str) -> Column:
        return zeroifnull(F.sum("n").over(Window.partitionBy(*keys)))

    pooled_share = try_divide(sum_counts_by("hour"), sum_counts_by())
    smoothed_share = (
        sum_counts_by("weekday", "hour") + PROFILE_PRIOR * pooled_share
    ) / (sum_counts_by("weekday") + PROFILE_PRIOR)
    hourly_profile = (
        documents.sparkSession.range(7, numPartitions=1)
        .select(col("id").alias("weekday"), explode(lit(list(range(24)))).alias("hour"))
        .join(weighted_counts, ["weekday", "hour"], "left")
        .coalesce(1)
        .select("weekday", "hour", smoothed_share.alias("share"))
    )
    forecast = (
        calendar.filter(col("day") >= period.cutoff)
        .join(hourly_profile, "weekday")
        .select("day", "hour", (col("expected") * col("share")).alias("forecast"))
    )
    hour_start = timestamp_micros(
        unix_micros(date_start("day")) + col("hour") * to_micros(HOUR)
    )
    return _with_actuals_and_baseline(forecast, counts, "hour", period).select(
        hour_start.alias("hour_start"), "actual", "baseline", "forecast"
    )


def log_rmse(forecast: DataFrame) -> DataFrame:
    """Log the RMSE of the forecast and the baseline, and return the checkpointed DataFrame."""
    forecast = checkpoint(forecast)
    rmse_columns = [
        sqrt(avg((col(prediction_col) - col("actual")) ** 2)).alias(prediction_col)
        for prediction_col in ("forecast", "baseline")
    ]
    log.info(
        "Root mean squared errors: %s", forecast.agg(*rmse_columns).first().asDict()
    )
    return forecast
