"""Enforcement coverage: camera miss rates and notice counts by speed tolerance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    zeroifnull,
)

from pacegate.analytics.drives import PlausibleSpeedRange
from pacegate.detection.readings import get_identified_readings, with_speeding_flag
from pacegate.functions.speeds import distance_speed
from pacegate.functions.times import seconds_between
from pacegate.operators.ordered import (
    RunningAggregate,
    dimension_with_running_aggregates,
    with_running_aggregates,
)
from pacegate.road.cameras import with_camera
from pacegate.storage.tables import stored

MAX_TOLERANCE = 20


def _with_site_index(cameras: DataFrame) -> DataFrame:
    """Add ``site``, the number of distinct camera positions upstream."""
    positions = cameras.select("position_km").distinct()
    upstream_count = RunningAggregate(F.sum, lit(1), "earlier")
    sites = dimension_with_running_aggregates(
        positions, ["position_km"], site=upstream_count
    )
    return stored(cameras.join(sites.fillna({"site": 0}), "position_km"))


def compute_miss_rates(
    passages: DataFrame, cameras: DataFrame, speed_range: PlausibleSpeedRange
) -> DataFrame:
    """Compute each camera's miss rate from the drives between its two neighbouring sites.

    Gaps of more than one site are ignored, since the vehicle more likely left the road.
    """
    indexed_cameras = _with_site_index(cameras)
    order_cols = ["passed_at", "position_km", "site"]
    readings = with_camera(
        get_identified_readings(passages), indexed_cameras, "position_km", "site"
    )
    previous = col("before")
    current = struct(*order_cols)
    following = col("after")
    readings_with_neighbours = with_running_aggregates(
        readings.select("car_plate", *order_cols).distinct(),
        ["car_plate"],
        order_cols,
        before=RunningAggregate(F.max, current, "earlier"),
        after=RunningAggregate(F.min, current, "later"),
    )

    def is_plausible_drive(start: Column, end: Column, n_sites: int) -> Column:
        distance_km = end["position_km"] - start["position_km"]
        speed = distance_speed(
            distance_km, seconds_between(start["passed_at"], end["passed_at"])
        )
        return (end["site"] - start["site"] == n_sites) & speed.between(
            speed_range.least, speed_range.most
        )

    is_seen = is_plausible_drive(previous, current, 1) & is_plausible_drive(
        current, following, 1
    )
    is_missed = is_plausible_drive(previous, current, 2)
    site_counts = readings_with_neighbours.groupBy(
        (previous["site"] + 1).alias("site")
    ).agg(count_if(is_seen).alias("n_seen"), count_if(is_missed).alias("n_missed"))
    camera_counts = indexed_cameras.join(site_counts, "site", "left").fillna(
        0, ["n_seen", "n_missed"]
    )
    miss_rate = try_divide("n_missed", col("n_missed") + col("n_seen"))
    return camera_counts.select(
        "camera_id", "position_km", "n_seen", "n_missed", miss_rate.alias("miss_rate")
    )


def count_notices_by_tolerance(
    passages: DataFrame, cameras: DataFrame, max_tolerance: int = MAX_TOLERANCE
) -> DataFrame:
    """Count distinct readings and plates above each integer tolerance, 0 to ``max_tolerance``."""
    if max_tolerance < 0:
        raise ValueError("The greatest tolerance cannot be negative")
    speeding_readings = with_speeding_flag(
        get_identified_readings(passages), cameras, "inner"
    ).filter("is_speeding")
    capped_excess = least(
        col("speed_reading") - col("speed_limit"), lit(max_tolerance + 1)
    )
    counts_by_plate = (
        speeding_readings.distinct()
        .groupBy("car_plate", (ceil(capped_excess) - 1).alias("exceeded"))
        .count()
        .groupBy("car_plate")
        .agg(collect_list(struct("exceeded", "count")).alias("counts"))
    )
    counts_by_excess = (
        counts_by_plate.select(
            array_max("counts.exceeded").alias("worst"), inline("counts")
        )
        .groupBy("exceeded")
        .agg(
            F.sum("count").alias("n_notices"),
            count_if(col("exceeded") == col("worst")).alias("n_vehicles"),
        )
    )
    exploded_counts = counts_by_excess.withColumn(
        "tolerance", explode(sequence(lit(0), "exceeded"))
    )
    tolerances = passages.sparkSession.range(max_tolerance + 1).toDF("tolerance")
    agg_exprs = [
        zeroifnull(F.sum(name)).alias(name) for name in ("n_notices", "n_vehicles")
    ]
    padded_counts = exploded_counts.unionByName(tolerances, allowMissingColumns=True)
    return padded_counts.groupBy("tolerance").agg(*agg_exprs)
