"""Difference-in-differences estimates of the effect of road signs on speed.

Speed limit changes compare the same vehicles before and after the sign, using segments with an
unchanged limit as the control group. Recorded signs compare the next camera's readings on days
with and without the sign, using cameras whose signs did not change as the control group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    lower,
    nullif,
    sqrt,
    struct,
    trim,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from pacegate.analytics.drives import (
    PlausibleSpeedRange,
    aggregate_drives_by_segment,
    with_endpoint_count,
)
from pacegate.detection.readings import select_readings
from pacegate.functions.times import utc_date
from pacegate.records.entries import INSTANTANEOUS, select_camera_entries
from pacegate.road.cameras import with_camera, with_next_camera
from pacegate.storage.files import checkpoint

_SITE_DAY_KEYS = ["position_km", "day"]
_MEASURES = ["speed", "speeding"]


def _get_instantaneous_violations(
    documents: DataFrame, cameras: DataFrame
) -> DataFrame:
    """Return the stored instantaneous violations with their camera's position."""
    violations = select_camera_entries(documents, cameras).filter(
        col("violation_type") == INSTANTANEOUS
    )
    return with_camera(violations, cameras, "position_km").withColumnRenamed(
        "violation_date", "day"
    )


def estimate_limit_change_effects(
    documents: DataFrame,
    passages: DataFrame,
    cameras: DataFrame,
    speed_range: PlausibleSpeedRange,
) -> DataFrame:
    """Estimate how the same vehicles' speeds change across a sign, by size of limit change.

    Every segment counts as a site, even without traffic. ``compliance`` is the speed effect as a
    fraction of the posted change. ``violation_ratio`` is the ratio of stored instantaneous
    violations at the camera after the sign to those at the camera before it.
    """
    speed_change = col("speed_end") - col("speed_start")
    segments = aggregate_drives_by_segment(
        passages,
        cameras,
        speed_range,
        changes=speed_change,
        squares=speed_change**2,
        fast_before=col("speed_start") > col("start_speed_limit"),
        fast_after=col("speed_end") > col("speed_limit"),
    )
    violations = _get_instantaneous_violations(documents, cameras)
    segments = with_endpoint_count(segments, violations, "start", "stored_before")
    segments = with_endpoint_count(segments, violations, "end", "stored_after")

    def mean_per_traversal(name: str) -> Column:
        return try_divide(F.sum(name), F.sum("n_traversals"))

    limit_change = (col("speed_limit") - col("start_speed_limit")).alias("limit_change")
    variance = mean_per_traversal("squares") - mean_per_traversal("changes") ** 2
    group_stats = checkpoint(
        segments.groupBy(lit("limit_change").alias("sign_kind"), limit_change).agg(
            count("*").alias("n_sites"),
            F.sum("n_traversals").alias("n_observations"),
            F.sum(col("n_interrupted") + col("n_implausible")).alias("n_set_aside"),
            mean_per_traversal("changes").alias("avg_speed_change"),
            mean_per_traversal("fast_before").alias("speeding_share_before"),
            mean_per_traversal("fast_after").alias("speeding_share_after"),
            try_divide(F.sum("stored_after"), F.sum("stored_before")).alias(
                "violation_ratio"
            ),
            try_divide(variance, F.sum("n_traversals") - 1).alias("squared_error"),
        )
    )
    share_change = col("speeding_share_after") - col("speeding_share_before")
    control_stats = group_stats.filter(col("limit_change") == 0).select(
        struct("avg_speed_change", "squared_error", share_change.alias("share_change"))
    )
    effect = col("avg_speed_change") - col("control.avg_speed_change")
    standard_error = sqrt(F.abs(col("squared_error") + col("control.squared_error")))
    control = when(col("limit_change") != 0, control_stats.scalar())
    return group_stats.withColumn("control", control).select(
        *group_stats.drop("squared_error").columns,
        effect.alias("speed_effect"),
        standard_error.alias("standard_error"),
        try_divide(effect, "limit_change").alias("compliance"),
        (share_change - col("control.share_change")).alias("speeding_share_effect"),
    )


def _aggregate_by_site_day(
    documents: DataFrame,
    passages: DataFrame,
    cameras: DataFrame,
    speed_range: PlausibleSpeedRange,
) -> DataFrame:
    """Aggregate plausible readings and stored violations by camera position and day."""
    distinct_readings = select_readings(passages).dropna(subset="passed_at").distinct()
    speed = when(speed_range.allow_reading("speed_reading"), col("speed_reading"))
    violations = _get_instantaneous_violations(documents, cameras)
    violation_counts = violations.groupBy(*_SITE_DAY_KEYS).agg(
        count("*").alias("stored")
    )
    return (
        with_camera(distinct_readings, cameras, "position_km", "speed_limit")
        .groupBy("position_km", utc_date("passed_at").alias("day"))
        .agg(
            count(speed).alias("n"),
            count_if(speed.isNull()).alias("set_aside"),
            F.sum(speed).alias("speed"),
            count_if(speed > col("speed_limit")).alias("speeding"),
            (var_pop(speed) * count(speed)).alias("scatter"),
        )
        .join(violation_counts, _SITE_DAY_KEYS, "left")
        .fillna(0)
    )


def _get_treated_site_days(
    site_days: DataFrame, signs: DataFrame, cameras: DataFrame
) -> DataFrame:
    """Return the daily rows of each site and sign kind observed both with and without the sign.

    ``stands`` flags the days the sign was present. A null start date is treated as unbounded.
    """
    sign_kind = coalesce(nullif(lower(trim("sign_kind")), lit("")), lit("unknown"))
    site_signs = with_next_camera(signs, cameras).select(
        "camera.position_km", sign_kind.alias("sign_kind"), "put_up_on", "taken_down_on"
    )
    is_absent = (col("day") < col("put_up_on")) | (col("day") >= col("taken_down_on"))
    flagged_days = (
        site_days.join(site_signs.distinct(), "position_km")
        .groupBy("sign_kind", *site_days.columns)
        .agg(F.max(coalesce(~is_absent, lit(True))).alias("stands"))
    )
    site_keys = ["position_km", "sign_kind"]
    observed_days = flagged_days.filter(col("n") > 0)
    state_counts = observed_days.groupBy(*site_keys).agg(
        count_distinct("stands").alias("sides")
    )
    return flagged_days.join(
        state_counts.filter(col("sides") == 2), site_keys, "left_semi"
    )


def _estimate_day_effects(control_days: DataFrame) -> DataFrame:
    """Estimate each day's effect as the mean deviation of control readings from their site mean."""
    site_means = control_days.groupBy("position_km").agg(
        *[
            try_divide(F.sum(name), F.sum("n")).alias(f"usual_{name}")
            for name in _MEASURES
        ]
    )
    residual_sums = {
        name: F.sum(col(name) - col("n") * col(f"usual_{name}")) for name in _MEASURES
    }
    effects = [
        try_divide(residual_sums[name], F.sum("n")).alias(f"day_{name}")
        for name in _MEASURES
    ]
    return control_days.join(site_means, "position_km").groupBy("day").agg(*effects)


def estimate_recorded_sign_effects(
    documents: DataFrame,
    passages: DataFrame,
    cameras: DataFrame,
    signs: DataFrame,
    speed_range: PlausibleSpeedRange,
) -> DataFrame:
    """Estimate the effect of installed or removed signs on the next camera's readings, by kind.

    "Before" means without the sign and "after" with it. Sites are pooled with precision weights.
    ``violation_ratio`` compares stored instantaneous violations per reading. The standard error
    assumes independent readings, so it is underestimated when the same vehicles pass repeatedly.
    """
    site_days = checkpoint(
        _aggregate_by_site_day(documents, passages, cameras, speed_range)
    )
    treated_days = checkpoint(_get_treated_site_days(site_days, signs, cameras))
    day_effects = _estimate_day_effects(
        site_days.join(treated_days, "position_km", "left_anti")
    )
    has_sign, n = col("stands"), col("n")

    def mean_per_reading(value: Column, condition: Column) -> Column:
        return F.sum(when(condition, value)) / F.sum(when(condition, n))

    def mean_difference(value: Column) -> Column:
        return mean_per_reading(value, has_sign) - mean_per_reading(value, ~has_sign)

    def estimate_effect(name: str) -> Column:
        return mean_difference(col(name) - n * zeroifnull(f"day_{name}"))

    site_metrics = {
        "avg_speed_change": mean_difference(col("speed")),
        "speeding_share_before": mean_per_reading(col("speeding"), ~has_sign),
        "speeding_share_after": mean_per_reading(col("speeding"), has_sign),
        "stored_before": mean_per_reading(col("stored"), ~has_sign),
        "stored_after": mean_per_reading(col("stored"), has_sign),
        "speed_effect": estimate_effect("speed"),
        "speeding_share_effect": estimate_effect("speeding"),
        "variance": try_divide(F.sum("scatter"), F.sum(greatest(n - 1, lit(0)))),
    }
    site_stats = (
        treated_days.join(day_effects, "day", "left")
        .groupBy("position_km", "sign_kind")
        .agg(
            F.sum(n).alias("n_observations"),
            F.sum("set_aside").alias("n_set_aside"),
            (F.sum(when(has_sign, n)) / F.sum(n) * F.sum(when(~has_sign, n))).alias(
                "weight"
            ),
            *[value.alias(name) for name, value in site_metrics.items()],
        )
    )
    weight = col("weight")
    pooled_stats = site_stats.groupBy("sign_kind").agg(
        count("*").alias("n_sites"),
        *[
            F.sum(name).alias(name)
            for name in ("n_observations", "n_set_aside", "weight")
        ],
        *[
            (F.sum(col(name) * weight) / F.sum(weight)).alias(name)
            for name in site_metrics
        ],
    )
    return pooled_stats.withColumns(
        {
            "violation_ratio": try_divide("stored_after", "stored_before"),
            "standard_error": sqrt(col("variance") / col("weight")),
        }
    ).drop("stored_before", "stored_after", "variance", "weight")
