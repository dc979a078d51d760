"""Transformations on individual readings, and the violation row format shared by all rules."""

from datetime import timedelta
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

from pacegate.functions.speeds import exceeds, finite
from pacegate.functions.times import utc_date
from pacegate.records.entries import AVERAGE, FACT_COLUMNS, INSTANTANEOUS
from pacegate.road.cameras import with_camera

# Maximum time between a vehicle's passages at consecutive cameras for them to match.
MATCH_MINUTES = 10
MATCH_WINDOW = timedelta(minutes=MATCH_MINUTES)

# Average speed is either the mean of the readings at two cameras or distance over time.
AverageMethod = Literal["mean_speed", "distance_speed"]

SIGHTING_KEYS = ["car_plate", "camera_id", "passed_at"]


class Feeds(NamedTuple):
    """Passages from the three feeds, in order of travel."""

    a: DataFrame
    b: DataFrame
    c: DataFrame

    @classmethod
    def split(cls, passages: DataFrame) -> "Feeds":
        """Split passages into feeds by ``producer_id``."""
        return cls(
            *(
                passages.filter(col("producer_id") == producer_id)
                for producer_id in "ABC"
            )
        )

    def distinct(self) -> "Feeds":
        """Return each feed's deduplicated readings that have a plate and a timestamp."""
        return Feeds(*(get_identified_readings(feed).dropDuplicates() for feed in self))


def select_readings(passages: DataFrame, *extra_columns: str) -> DataFrame:
    """Project passages to their measurement columns, so that duplicates become identical rows."""
    # Adding zero normalises -0.0 to 0.0; the streaming state store would treat them as distinct.
    return passages.select(
        *extra_columns,
        *SIGHTING_KEYS,
        (finite("speed_reading") + 0.0).alias("speed_reading")
    )


def get_identified_readings(passages: DataFrame) -> DataFrame:
    """Return the readings with a non-null plate and timestamp."""
    return select_readings(passages).filter(
        col("car_plate").isNotNull() & col("passed_at").isNotNull()
    )


def get_distinct_sightings(passages: DataFrame) -> DataFrame:
    """Return the distinct combinations of non-null plate, camera and timestamp."""
    return (
        get_identified_readings(passages)
        .filter(col("camera_id").isNotNull())
        .select(*SIGHTING_KEYS)
        .distinct()
    )


def with_speeding_flag(
    passages: DataFrame, cameras: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the camera's ``speed_limit`` and ``is_speeding``. An unknown camera has no limit."""
    cleaned = passages.withColumn("speed_reading", finite("speed_reading"))
    return with_camera(cleaned, cameras, "speed_limit", how=how).withColumn(
        "is_speeding", exceeds(col("speed_reading"), col("speed_limit"))
    )


def speeding(passages: DataFrame, cameras: DataFrame) -> DataFrame:
    """Return distinct identified readings above their camera's limit, including ``speed_limit``."""
    readings = with_camera(get_identified_readings(passages), cameras, "speed_limit")
    return readings.filter(col("speed_reading") > col("speed_limit")).dropDuplicates()


def _build_candidate_struct(*values: Column) -> Column:
    field_names = [*FACT_COLUMNS, "speed_limit"]
    return struct(
        *[value.alias(name) for name, value in zip(field_names, values, strict=True)]
    )


def instantaneous(
    camera_col: str, time_col: str, speed_col: str, limit_col: str
) -> Column:
    """Build an instantaneous violation candidate from the given columns."""
    null_camera = lit(None).cast("bigint")
    null_time = lit(None).cast("timestamp")
    endpoint_columns = [col(camera_col), null_camera, col(time_col), null_time]
    return _build_candidate_struct(
        lit(INSTANTANEOUS), *endpoint_columns, col(speed_col), col(limit_col)
    )


def average(speed: Column, limit_col: str) -> Column:
    """Build an average-speed violation candidate between a row's start and end cameras."""
    endpoint_columns = [
        "camera_id_start",
        "camera_id_end",
        "timestamp_start",
        "timestamp_end",
    ]
    return _build_candidate_struct(
        lit(AVERAGE), *map(col, endpoint_columns), speed, col(limit_col)
    )


def select_violations(df: DataFrame, *candidates: Column) -> DataFrame:
    """Return the candidates that exceed their speed limit, dated by their last timestamp in UTC."""
    violation_date = utc_date(coalesce("timestamp_end", "timestamp_start"))
    return (
        df.select("car_plate", inline(array(*candidates)))
        .filter(col("measured_speed") > col("speed_limit"))
        .select(
            "car_plate",
            violation_date.alias("violation_date"),
            *FACT_COLUMNS,
            "speed_limit"
        )
    )
