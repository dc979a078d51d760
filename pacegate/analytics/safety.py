"""Segment risk scores and crash black spots, based on crash reports and driving behaviour."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    lower,
    min_by,
    sqrt,
    stddev_pop,
    struct,
    trim,
    try_divide,
    when,
    zeroifnull,
)

from pacegate.analytics.drives import (
    PlausibleSpeedRange,
    aggregate_drives_by_segment,
    with_endpoint_count,
)
from pacegate.detection.segments import SEGMENT_KEYS
from pacegate.operators.ordered import with_row_numbers
from pacegate.records.entries import select_camera_entries
from pacegate.road.cameras import segments as road_segments
from pacegate.road.cameras import with_camera, with_next_camera
from pacegate.storage.files import checkpoint

log = logging.getLogger(__name__)

# In Nilsson's power model (2004), fatal crashes grow with this power of speed.
FATAL_CRASH_POWER = 4

# An end reading more than this many km/h below the drive's average speed counts as hard braking.
HARD_BRAKING = 20

# Shrinkage priors: at this many drives or crashes, segment and road-wide metrics have equal weight.
PRIOR_DRIVES = 50
PRIOR_CRASHES = 5

SEVERE_LEVELS = ["serious", "fatal"]

_CRASH_COUNT_COLUMNS = ["n_crashes", "n_severe_crashes"]


def _locate_crashes(crashes: DataFrame, cameras: DataFrame) -> DataFrame:
    """Count crashes per position, deduplicated on position and time, and add the next camera."""
    is_severe = coalesce(lower(trim("severity")).isin(SEVERE_LEVELS), lit(False))
    fallback_key = when(col("crashed_at").isNull(), col("report_id"))
    crash_counts = checkpoint(
        crashes.groupBy("position_km", "crashed_at", fallback_key)
        .agg(F.max(is_severe).alias("severe"))
        .groupBy("position_km")
        .agg(
            count("*").alias("n_crashes"), count_if("severe").alias("n_severe_crashes")
        )
    )
    log.info(
        "The reports tell of %d crashes",
        crash_counts.agg(F.sum("n_crashes")).first()[0] or 0,
    )
    return with_next_camera(crash_counts, cameras).withColumn(
        "camera_id_end", col("camera.camera_id")
    )


def _sum_crashes_by(crash_counts: DataFrame, *keys: Column | str) -> DataFrame:
    return crash_counts.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in _CRASH_COUNT_COLUMNS]
    )


def find_black_spots(
    crashes: DataFrame, cameras: DataFrame, window_metres: int
) -> DataFrame:
    """Find the ``window_metres`` stretch with the most crashes on each segment that has any.

    Ties go to the lowest position. Crashes are pre-aggregated per metre, so the size of each window
    partition is bounded by the segment's length.
    """
    segment_window = Window.partitionBy("camera_id_end")
    sliding_window = segment_window.orderBy("metre").rangeBetween(0, window_metres - 1)
    position_metres = F.round(col("position_km") * 1000).alias("metre")
    candidates = _sum_crashes_by(
        _locate_crashes(crashes, cameras), "camera_id_end", position_metres
    ).select(
        "camera_id_end",
        (col("metre") / 1000).alias("from_km"),
        (F.max("metre").over(sliding_window) / 1000).alias("to_km"),
        *[
            F.sum(name).over(sliding_window).alias(name)
            for name in _CRASH_COUNT_COLUMNS
        ],
        (
            F.sum("n_crashes").over(sliding_window)
            / F.sum("n_crashes").over(segment_window)
        ).alias("share"),
    )
    black_spot = min_by(struct("*"), struct(-col("n_crashes"), "from_km")).alias("spot")
    lift = col("share") * greatest(col("length_km") * 1000 / window_metres, lit(1.0))
    return (
        candidates.groupBy("camera_id_end")
        .agg(black_spot)
        .select("spot.*")
        .join(road_segments(cameras), "camera_id_end")
        .select("camera_id_start", *candidates.columns, lift.alias("lift"))
    )


def _build_risk_indicators(get_total: Callable[[str], Column]) -> dict[str, Column]:
    """Build the driving risk indicators from drive totals looked up by name with ``get_total``."""
    n_traversals = get_total("n_traversals")
    variance = (
        try_divide(get_total("squares"), n_traversals)
        - try_divide(get_total("speed_sum"), n_traversals) ** 2
    )
    return {
        "fatal_risk_ratio": try_divide(get_total("risk"), get_total("legal_risk")),
        "speed_spread": sqrt(F.abs(variance)),
        "hard_braking_share": try_divide(get_total("brakings"), n_traversals),
    }


def _z_score_mean(df: DataFrame, columns: list[str]) -> Column:
    """Return each row's mean z-score across ``columns``. Constant columns and nulls score 0."""
    column_stats = df.agg(
        *[array(avg(name), stddev_pop(name)) for name in columns]
    ).first()
    z_scores = [
        zeroifnull((col(name) - mean) / stddev) if stddev else lit(0.0)
        for name, (mean, stddev) in zip(columns, column_stats)
    ]
    return sum(z_scores) / len(z_scores)


def rank_segments_by_crash_risk(
    documents: DataFrame,
    passages: DataFrame,
    cameras: DataFrame,
    crashes: DataFrame,
    speed_range: PlausibleSpeedRange,
) -> DataFrame:
    """Rank every segment by its crash history and four driving risk indicators.

    ``fatal_risk_ratio`` is the risk at observed speeds divided by the risk with speeds capped at
    the limit. ``speed_spread`` is the standard deviation of speeds. ``crash_ratio`` compares
    observed crashes with those expected for the segment's length. Crashes and driving each make up
    half the score, and small-sample estimates in it are shrunk towards the road-wide values.
    """
    speed = col("distance_speed")
    length_km = col("length_km")
    capped_speed = least(speed, greatest("speed_limit", lit(1)))
    measures = {
        "speed_sum": speed,
        "squares": speed**2,
        "risk": speed**FATAL_CRASH_POWER,
        "legal_risk": capped_speed**FATAL_CRASH_POWER,
        "brakings": speed - col("speed_end") > HARD_BRAKING,
    }
    violations = with_camera(
        select_camera_entries(documents, cameras), cameras, "position_km"
    )
    drive_totals = aggregate_drives_by_segment(
        passages, cameras, speed_range, **measures
    )
    segment_totals = checkpoint(
        with_endpoint_count(drive_totals, violations, "end", "n_violations")
        .join(
            _sum_crashes_by(_locate_crashes(crashes, cameras), "camera_id_end"),
            "camera_id_end",
            "left",
        )
        .fillna(0, ["n_crashes", "n_severe_crashes"])
    )
    sum_cols = [*measures, "n_traversals", "n_crashes", "length_km"]
    road_totals = segment_totals.agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in sum_cols]
    ).first()
    log.info("%d of them lie on a segment", road_totals["n_crashes"])

    prior_weight = PRIOR_DRIVES / max(road_totals["n_traversals"], 1)
    smoothed_indicators = _build_risk_indicators(
        lambda name: col(name) + prior_weight * road_totals[name]
    )
    expected_crashes = zeroifnull(
        try_divide(length_km * road_totals["n_crashes"], lit(road_totals["length_km"]))
    )
    segment_metrics = segment_totals.select(
        *SEGMENT_KEYS,
        "length_km",
        "speed_limit",
        "n_traversals",
        "n_interrupted",
        "n_implausible",
        try_divide("speed_sum", "n_traversals").alias("avg_speed"),
        *[expr.alias(name) for name, expr in _build_risk_indicators(col).items()],
        "n_violations",
        try_divide("n_violations", length_km).alias("violations_per_km"),
        "n_crashes",
        "n_severe_crashes",
        ((col("n_crashes") + PRIOR_CRASHES) / (expected_crashes + PRIOR_CRASHES)).alias(
            "crash_ratio"
        ),
        struct(*[expr.alias(name) for name, expr in smoothed_indicators.items()]).alias(
            "shrunken"
        ),
    )
    indicator_cols = [
        *(f"shrunken.{name}" for name in smoothed_indicators),
        "violations_per_km",
    ]
    risk_score = (
        _z_score_mean(segment_metrics, indicator_cols)
        + _z_score_mean(segment_metrics, ["crash_ratio"])
    ) / 2
    scored_segments = segment_metrics.withColumns(
        {"risk_score": risk_score, "highest_first": -risk_score}
    ).drop("shrunken")
    ranked_segments = with_row_numbers(
        scored_segments, ["highest_first", "camera_id_start"], "risk_rank"
    )
    return ranked_segments.drop("highest_first")
