"""Per-segment driving statistics for all traffic, regardless of segment length.

Detection matches passages within ten minutes, which on a long segment finds only extreme speeders
and cloned plates. A *drive* is instead two consecutive readings of a plate at a segment's endpoints.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from pacegate.analytics.vehicles import MAX_POSSIBLE_SPEED
from pacegate.detection.readings import get_identified_readings
from pacegate.functions.speeds import distance_speed
from pacegate.functions.times import seconds_between
from pacegate.operators.joins import broadcast_if_small
from pacegate.operators.ordered import RunningAggregate, with_running_aggregates
from pacegate.road.cameras import segments, with_both_cameras, with_camera
from pacegate.storage.files import checkpoint

MIN_DRIVING_SPEED = 20.0

_SEGMENT_POSITION_COLUMNS = ["start_position_km", "end_position_km"]


@dataclass(frozen=True)
class PlausibleSpeedRange:
    """Speed bounds for a valid drive. Slower implies a stop; faster, a cloned plate or a fault."""

    least: float = MIN_DRIVING_SPEED
    most: float = MAX_POSSIBLE_SPEED

    def allow_reading(self, speed_col: str) -> Column:
        """Check that a speed reading is non-null, positive and within the upper bound."""
        return coalesce(
            (col(speed_col) > 0) & (col(speed_col) <= self.most), lit(False)
        )


def _pair_consecutive_readings(passages: DataFrame, cameras: DataFrame) -> DataFrame:
    """Pair each plate's consecutive distinct readings and return their positions and speeds."""
    readings = (
        with_camera(get_identified_readings(passages), cameras, "position_km")
        .drop("camera_id")
        .distinct()
    )
    order_cols = ["passed_at", "position_km", "speed_reading"]
    previous_reading = RunningAggregate(F.max, struct(*order_cols), "earlier")
    distance_km = col("position_km") - col("previous.position_km")
    elapsed_seconds = seconds_between("previous.passed_at", "passed_at")
    return with_running_aggregates(
        readings, ["car_plate"], order_cols, previous=previous_reading
    ).select(
        col("previous.position_km").alias("start_position_km"),
        col("position_km").alias("end_position_km"),
        col("previous.speed_reading").alias("speed_start"),
        col("speed_reading").alias("speed_end"),
        distance_speed(distance_km, elapsed_seconds).alias("distance_speed"),
    )


def aggregate_drives_by_segment(
    passages: DataFrame,
    cameras: DataFrame,
    speed_range: PlausibleSpeedRange,
    **measures: Column,
) -> DataFrame:
    """Count the plausible drives on every segment and sum each of ``measures`` over them.

    ``n_interrupted`` and ``n_implausible`` count the excluded drives. The join key is position
    rather than camera id, so an offline camera loses no traffic recorded by a co-located one.
    """
    all_segments = checkpoint(
        with_both_cameras(segments(cameras), cameras, "position_km")
    )
    nonzero_segments = broadcast_if_small(all_segments.filter(col("length_km") > 0))
    speed = col("distance_speed")
    is_traversal = col("outcome") == "traversals"
    has_valid_readings = speed_range.allow_reading(
        "speed_start"
    ) & speed_range.allow_reading("speed_end")
    outcome = (
        when(speed < speed_range.least, "interrupted")
        .when(has_valid_readings & (speed <= speed_range.most), "traversals")
        .otherwise("implausible")
    )
    agg_exprs = {
        f"n_{name}": count_if(col("outcome") == name)
        for name in ("traversals", "interrupted", "implausible")
    } | {
        name: F.sum(when(is_traversal, expr.cast("double")))
        for name, expr in measures.items()
    }
    segment_totals = (
        _pair_consecutive_readings(passages, cameras)
        .join(nonzero_segments, _SEGMENT_POSITION_COLUMNS)
        .withColumn("outcome", outcome)
        .groupBy("camera_id_start")
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
    )
    return all_segments.join(segment_totals, "camera_id_start", "left").fillna(
        0, [*agg_exprs]
    )


def with_endpoint_count(
    road_segments: DataFrame, events: DataFrame, endpoint: str, count_col: str
) -> DataFrame:
    """Add ``count_col``, the number of ``events`` at the position of each segment's ``endpoint``."""
    position_col = f"{endpoint}_position_km"
    counts = events.groupBy(col("position_km").alias(position_col)).agg(
        count("*").alias(count_col)
    )
    return road_segments.join(counts, position_col, "left").fillna({count_col: 0})
