"""Jobs that load and query the camera table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from pacegate.road import cameras
from pacegate.sources.dataset import Dataset
from pacegate.storage.tables import OutputFolder


def load_cameras(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load cameras.csv into the camera table, failing on invalid numbers or duplicate ids.

    The table is fully overwritten and returned with abbreviated column names. Invalid input
    leaves the existing table unchanged.
    """
    stored_cameras = cameras.store_cameras(
        Dataset(spark, data_dir).cameras, OutputFolder(spark, output)
    )
    return stored_cameras.withColumnsRenamed(
        {"latitude": "lat", "longitude": "lon", "position_km": "pos"}
    )


def camera_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List road segments with their length, speed limit and minimum legal travel time.

    Cameras are ordered by ``position_km``, then by id. Each segment uses its end camera's limit.
    """
    speed_limit = col("speed_limit")
    return (
        cameras.segments(Dataset(spark, data_dir).cameras)
        .withColumn(
            "min_legal_seconds",
            when(speed_limit > 0, col("length_km") * 3600 / speed_limit),
        )
        .drop("start_speed_limit")
    )
