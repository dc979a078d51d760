"""Predict which cameras will be violation hotspots in the next hour.

A camera's expected count is the road's recent level, times the hour and weekday seasonal factor,
times the camera's share. Factors and shares use the full history, since a few weeks is too small
a sample for a low-volume camera. A logistic regression combines this with one-hour lag features.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    lag,
    lit,
    log,
    pmod,
    sequence,
    sqrt,
    timestamp_micros,
    when,
    zeroifnull,
)

from pacegate.analytics.hotspots import BUSY_FACTOR
from pacegate.forecasting.scoring import with_score
from pacegate.functions.times import HOUR, to_micros, midnight, period_number
from pacegate.storage.files import checkpoint

HOURS_PER_WEEK = 7 * 24
RECENT_HOURS = 4 * HOURS_PER_WEEK
SCORED_HOURS = 2 * HOURS_PER_WEEK
TRAINING_WEEKS = 4
L2_PENALTY = 0.001


def _sum_counts_before_cutoff(lookback_hours: int | None = None) -> Column:
    """Sum the counts before the cutoff, limited to the last ``lookback_hours`` if given."""
    offset = col("offset")
    is_in_range = (
        offset < 0 if lookback_hours is None else offset.between(-lookback_hours, -1)
    )
    return zeroifnull(F.sum(when(is_in_range, col("n"))))


def _build_road_features(counts: DataFrame, training_hours: int) -> DataFrame:
    """Compute each hour's expected count per past violation and lagged actual-to-expected ratio.

    Only training and scoring hours are included, which bounds the window and broadcast sizes.
    """
    offset = col("offset")
    time_parts = {
        "hour": pmod(offset, lit(24)),
        "weekday": pmod(floor(offset / 24), lit(7)),
    }
    hourly_totals = checkpoint(
        counts.groupBy("offset").agg(F.sum("n").alias("n")).withColumns(time_parts)
    )
    past_total, recent_total = hourly_totals.agg(
        _sum_counts_before_cutoff() + 1, _sum_counts_before_cutoff(RECENT_HOURS) + 1
    ).first()

    def sum_counts_by(time_part: str) -> DataFrame:
        return hourly_totals.groupBy(time_part).agg(
            _sum_counts_before_cutoff().alias(f"in_{time_part}")
        )

    seasonal_factor = (
        HOURS_PER_WEEK
        * (col("in_hour") + 1)
        / past_total
        * (col("in_weekday") + 1)
        / past_total
    )
    actual_to_expected = (col("n") + 1) / (col("expected") + 1)
    return (
        counts.sparkSession.range(-training_hours - 1, SCORED_HOURS, numPartitions=1)
        .toDF("offset")
        .withColumns(time_parts)
        .join(hourly_totals.select("offset", "n"), "offset", "left")
        .join(sum_counts_by("hour"), "hour", "left")
        .join(sum_counts_by("weekday"), "weekday", "left")
        .fillna(0)
        .withColumn("expected", recent_total / RECENT_HOURS * seasonal_factor)
        .select(
            "offset",
            (col("expected") / past_total).alias("rate"),
            lag(actual_to_expected)
            .over(Window.orderBy("offset"))
            .alias("road_surprise"),
        )
    )


def _build_camera_hour_features(
    counts: DataFrame, cameras: DataFrame, training_hours: int
) -> DataFrame:
    """Build the features and label for every camera in every training or scoring hour."""
    totals = counts.groupBy("camera_id").agg(
        _sum_counts_before_cutoff().alias("past"),
        _sum_counts_before_cutoff(RECENT_HOURS).alias("recent"),
    )
    offsets = sequence(lit(-training_hours).cast("bigint"), lit(SCORED_HOURS - 1))
    threshold = BUSY_FACTOR * col("recent") / RECENT_HOURS
    camera_window = Window.partitionBy("camera_id").orderBy("offset")
    return (
        cameras.select("camera_id")
        .join(totals, "camera_id", "left")
        .withColumn("offset", explode(offsets))
        .join(counts, ["camera_id", "offset"], "left")
        .fillna(0)
        .join(broadcast(_build_road_features(counts, training_hours)), "offset")
        .withColumns(
            {
                "is_hot": col("n") > threshold,
                "needed": floor(threshold) + 1,
                "expected": (col("past") + 0.5) * col("rate"),
                "n_before": lag("n", default=0).over(camera_window),
            }
        )
    )


def score_hotspot_hours(
    hourly_counts: DataFrame,
    cameras: DataFrame,
    cutoff: date,
    training_weeks: int = TRAINING_WEEKS,
) -> DataFrame:
    """Return the hotspot label and predicted probability per camera and hour after the cutoff.

    ``hourly_counts`` holds violations per camera and hour. An hour is a hotspot if its count is
    unusually high relative to the camera's mean over the weeks before the cutoff. Scores use only
    earlier hours. Features use the full history; training rows cover the last ``training_weeks``.
    """
    cutoff_hour = period_number(lit(midnight(cutoff)), HOUR)
    counts = hourly_counts.select(
        "camera_id",
        (period_number("hour_start", HOUR) - cutoff_hour).alias("offset"),
        col("n_violations").alias("n"),
    )
    features_df = checkpoint(
        _build_camera_hour_features(
            checkpoint(counts), cameras, training_weeks * HOURS_PER_WEEK
        )
    )
    features = [
        log("rate"),
        log("expected"),
        # The square-root transform stabilizes the variance of counts across cameras.
        sqrt("expected") - sqrt("needed"),
        log((col("n_before") + 1) / (col("expected") + 1)),
        log("road_surprise"),
    ]
    is_past = col("offset") < 0
    scored = with_score(
        features_df.filter(~is_past),
        features_df.filter(is_past),
        features,
        "is_hot",
        L2_PENALTY,
    )
    hour_start = timestamp_micros((cutoff_hour + col("offset")) * to_micros(HOUR))
    return scored.select("camera_id", hour_start.alias("hour_start"), "is_hot", "score")
