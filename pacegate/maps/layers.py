"""Build map layers from flattened entries. ``group_cols`` are the columns that identify a map."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    format_string,
    least,
    lit,
    row_number,
    sqrt,
)

from pacegate.functions.times import clock_text, utc_hour
from pacegate.records.entries import AVERAGE, CAMERA_FIELDS, recording_field
from pacegate.road.cameras import with_both_cameras, with_camera
from pacegate.storage.tables import stored

# The number of violations at which the colour scale reaches red.
FULL_SCALE = 200

MIN_RADIUS = 4
WHOLE_DAY = -1

LOCATION_COLUMNS = ["latitude", "longitude"]


def _format_label(**fields: str) -> Column:
    """Build a label with 'Name: value' for each field, showing nulls as a dash."""
    formatted_fields = [
        concat(lit(f"{name}: "), coalesce(col(column).cast("string"), lit("-")))
        for name, column in fields.items()
    ]
    return concat_ws(" | ", *formatted_fields)


def _with_colour(counts: DataFrame) -> DataFrame:
    """Add ``intensity`` (0 to 1) and its hex ``colour`` on a green-yellow-red scale."""
    intensity = least(col("n_violations") / FULL_SCALE, lit(1.0))
    red, green = (
        least(level * 510, lit(255)).cast("int") for level in (intensity, 1 - intensity)
    )
    colour = format_string("#%02x%02x00", red, green)
    return counts.withColumns({"intensity": intensity, "colour": colour})


def _count_violations(entries: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``n_violations`` per key by summing ``n_entries`` if present, or else counting rows."""
    total = F.sum("n_entries") if "n_entries" in entries.columns else count("*")
    return entries.groupBy(*keys).agg(total.alias("n_violations"))


def build_markers(entries: DataFrame, cameras: DataFrame) -> DataFrame:
    """Build a marker with coordinates and a popup for each entry recorded by a known camera."""
    with_location = with_camera(
        entries.withColumn("camera_id", recording_field("camera_id")),
        cameras,
        *LOCATION_COLUMNS,
    )
    popup = _format_label(
        Camera="camera_id",
        Plate="car_plate",
        Type="violation_type",
        Time="time_text",
        Speed="measured_speed",
    )
    return with_location.select(
        "doc_id",
        "entry_no",
        "violation_date",
        "car_plate",
        "violation_type",
        "camera_id",
        *LOCATION_COLUMNS,
        utc_hour("timestamp_start").alias("start_hour"),
        clock_text(recording_field("timestamp")).alias("time_text"),
        "measured_speed",
    ).withColumn("popup", popup)


def build_segment_lines(
    entries: DataFrame, cameras: DataFrame, *group_cols: str
) -> DataFrame:
    """Build a line for each pair of known cameras with average-speed violations."""
    endpoint_cols = ["camera_id_start", "camera_id_end"]
    counts = _count_violations(
        entries.filter(col("violation_type") == AVERAGE), *group_cols, *endpoint_cols
    )
    with_location = with_both_cameras(counts, cameras, *LOCATION_COLUMNS).select(
        *group_cols,
        *endpoint_cols,
        *[f"{side}_{name}" for side in ("start", "end") for name in LOCATION_COLUMNS],
        "n_violations",
    )
    popup = _format_label(
        From="camera_id_start", To="camera_id_end", Violations="n_violations"
    )
    return _with_colour(with_location).withColumn("popup", popup)


def build_camera_circles(
    entries: DataFrame, cameras: DataFrame, *group_cols: str
) -> DataFrame:
    """Build a circle for each known camera, sized by the number of violations it recorded."""
    counts = _count_violations(
        entries, *group_cols, recording_field("camera_id").alias("camera_id")
    )
    with_location = with_camera(counts, cameras, *LOCATION_COLUMNS).select(
        *group_cols,
        "camera_id",
        *LOCATION_COLUMNS,
        "n_violations",
        (MIN_RADIUS + sqrt("n_violations")).alias("radius"),
    )
    popup = _format_label(Camera="camera_id", Violations="n_violations")
    return _with_colour(with_location).withColumn("popup", popup)


def build_hourly_camera_circles(entries: DataFrame, cameras: DataFrame) -> DataFrame:
    """Build camera circles ranked by violation count, for each date and each of its start hours."""
    group_cols = ["violation_date", "start_hour"]
    hours = explode(array(lit(WHOLE_DAY), utc_hour("timestamp_start")))
    hourly_entries = entries.withColumn("start_hour", hours).filter(
        col("start_hour").isNotNull()
    )
    rank_window = Window.partitionBy(*group_cols).orderBy(
        desc("n_violations"), "camera_id"
    )
    return build_camera_circles(hourly_entries, cameras, *group_cols).withColumn(
        "camera_rank", row_number().over(rank_window)
    )


def compute_centres(
    entries: DataFrame, cameras: DataFrame, *group_cols: str
) -> DataFrame:
    """Return the mean location of each map's distinct known start cameras, or null if it has none."""
    start_cameras = entries.select(*group_cols, "camera_id_start").distinct()
    return (
        with_camera(
            start_cameras, cameras, *LOCATION_COLUMNS, on="camera_id_start", how="left"
        )
        .groupBy(*group_cols)
        .agg(
            count("latitude").alias("n_cameras"),
            *[avg(name).alias(name) for name in LOCATION_COLUMNS],
        )
    )


def build_layers(
    entries: DataFrame, cameras: DataFrame, *group_cols: str
) -> dict[str, DataFrame]:
    """Return the four layers by name. Without ``group_cols``, they form one map of all ``entries``."""
    segment_renames = {
        "camera_id_start": "camera_id",
        "start_latitude": "latitude",
        "start_longitude": "longitude",
        "camera_id_end": "end_camera_id",
    }
    by_cameras = entries.groupBy(*group_cols, *CAMERA_FIELDS)
    entry_counts = stored(by_cameras.agg(count("*").alias("n_entries")))
    return {
        "centre": compute_centres(entry_counts, cameras, *group_cols).filter(
            col("n_cameras") > 0
        ),
        "marker": build_markers(entries, cameras),
        "segment": build_segment_lines(
            entry_counts, cameras, *group_cols
        ).withColumnsRenamed(segment_renames),
        "hotspot": build_camera_circles(entry_counts, cameras, *group_cols),
    }
