"""Camera table loading, camera lookups and road segment derivation."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_distinct,
    count_if,
    struct,
)

from pacegate.functions.speeds import finite
from pacegate.operators.joins import broadcast_if_small
from pacegate.operators.ordered import (
    RunningAggregate,
    dimension_with_running_aggregates,
    with_running_aggregates,
)
from pacegate.storage.files import checkpoint
from pacegate.storage.tables import OutputFolder

log = logging.getLogger(__name__)


def store_cameras(cameras: DataFrame, output: OutputFolder) -> DataFrame:
    """Validate ``cameras``, overwrite the camera table and return the stored rows.

    Invalid input raises ``ValueError`` and leaves the existing table unchanged.
    """
    cameras = checkpoint(cameras)
    invalid_flags = array(*[finite(name).isNull() for name in cameras.columns])
    n_rows, n_ids, n_invalid = cameras.agg(
        count("*"),
        count_distinct("camera_id"),
        count_if(array_contains(invalid_flags, True)),
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} cameras have a missing or non-finite number")
    if n_ids < n_rows:
        raise ValueError(f"{n_rows - n_ids} rows repeat a camera_id")
    stored_cameras = output.save("cameras", cameras)
    log.info("Loaded %d cameras", n_rows)
    return stored_cameras


def with_camera(
    df: DataFrame,
    cameras: DataFrame,
    *columns: str,
    on: str = "camera_id",
    prefix: str = "",
    how: str = "inner",
) -> DataFrame:
    """Add columns of the camera named in ``on``. An inner join drops unknown cameras."""
    camera_lookup = cameras.select(
        col("camera_id").alias(on),
        *[col(name).alias(prefix + name) for name in columns],
    )
    return df.join(broadcast_if_small(camera_lookup, sized_like=cameras), on, how)


def with_both_cameras(
    df: DataFrame, cameras: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Add columns from the start and end cameras, prefixed with ``start_`` and ``end_``."""
    for side in ("start", "end"):
        df = with_camera(
            df, cameras, *columns, on=f"camera_id_{side}", prefix=f"{side}_", how=how
        )
    return df


def segments(cameras: DataFrame) -> DataFrame:
    """Build a segment from each camera to the next downstream, using the end camera's speed limit."""
    camera_struct = struct("position_km", "camera_id", "speed_limit")
    ordered = dimension_with_running_aggregates(
        cameras,
        ["position_km", "camera_id"],
        end=RunningAggregate(F.min, camera_struct, "later"),
    )
    return ordered.filter(col("end").isNotNull()).select(
        col("camera_id").alias("camera_id_start"),
        col("end.camera_id").alias("camera_id_end"),
        (col("end.position_km") - col("position_km")).alias("length_km"),
        col("end.speed_limit").alias("speed_limit"),
        col("speed_limit").alias("start_speed_limit"),
    )


def with_segment(df: DataFrame, cameras: DataFrame) -> DataFrame:
    """Join each row to the segment starting at ``camera_id_start``, dropping unmatched rows."""
    return df.join(
        broadcast_if_small(segments(cameras), sized_like=cameras), "camera_id_start"
    )


def with_next_camera(locations: DataFrame, cameras: DataFrame) -> DataFrame:
    """Add ``camera``: the position_km and camera_id of the first camera at or after each location.

    Locations beyond the last camera, or without a finite ``position_km``, are dropped.
    """
    camera_struct = struct("position_km", "camera_id").alias("own")
    camera_positions = cameras.select("position_km", "camera_id", camera_struct)
    valid_locations = locations.filter(finite("position_km").isNotNull())
    all_positions = valid_locations.unionByName(
        camera_positions, allowMissingColumns=True
    )
    # Locations have a null camera_id, so they sort before cameras at the same position.
    sort_columns = ["position_km", "camera_id"]
    return (
        with_running_aggregates(
            all_positions,
            [],
            sort_columns,
            camera=RunningAggregate(F.min, "own", "later"),
        )
        .filter(col("own").isNull() & col("camera").isNotNull())
        .select(*locations.columns, "camera")
    )
