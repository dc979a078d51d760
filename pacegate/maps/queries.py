"""Jobs that prepare map layers."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pacegate.functions.parsing import Example, parse_date_parameter
from pacegate.maps import geojson, layers
from pacegate.records import lookups
from pacegate.records.entries import (
    CAMERA_FIELDS,
    FACT_COLUMNS,
    explode_entries,
    select_entry_fields,
)
from pacegate.sources.dataset import Dataset
from pacegate.storage.tables import OutputFolder, cached, empty_dataframe

log = logging.getLogger(__name__)

MAP_FEATURES = (
    "layer STRING, camera_id BIGINT, latitude DOUBLE, longitude DOUBLE, end_camera_id BIGINT, "
    "end_latitude DOUBLE, end_longitude DOUBLE, n_violations BIGINT, intensity DOUBLE, "
    "radius DOUBLE, car_plate STRING, violation_type STRING, time_text STRING, "
    "measured_speed DOUBLE"
)


def build_violation_map(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    day: Example[str] = "2024-01-31",
    hour: int | None = None,
) -> DataFrame:
    """Write the map centre, markers, segment lines and camera circles for one day or hour.

    Each layer is saved as a table under ``day_map``. Returns the union of all layers, identified
    by the ``layer`` column. Features that depend on an unknown camera are excluded.
    """
    dataset = Dataset(spark, data_dir)
    folder = OutputFolder(spark, output)
    features = empty_dataframe(spark, MAP_FEATURES)
    columns = features.columns
    with cached(
        lookups.in_hour(dataset.documents_of(parse_date_parameter(day)), hour)
    ) as violations:
        if violations.isEmpty():
            log.warning(
                "No violations on %s%s", day, "" if hour is None else f" in hour {hour}"
            )
        for name, layer in layers.build_layers(violations, dataset.cameras).items():
            saved_layer = folder.save(f"day_map/{name}", layer).withColumn(
                "layer", lit(name)
            )
            features = features.unionByName(saved_layer, allowMissingColumns=True)
    return features.select(*columns)


def map_markers_all_days(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write a marker per violation, partitioned by date so any day's map can be served quickly."""
    dataset = Dataset(spark, data_dir)
    markers = layers.build_markers(
        explode_entries(dataset.documents_with(*FACT_COLUMNS)), dataset.cameras
    )
    order_by = ["start_hour", "doc_id", "entry_no"]
    return OutputFolder(spark, output).save(
        "map_markers", markers, "violation_date", order_by
    )


def map_segments_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's average-speed violations between cameras, as lines for the map."""
    dataset = Dataset(spark, data_dir)
    entries = select_entry_fields(dataset.documents, *CAMERA_FIELDS)
    return layers.build_segment_lines(entries, dataset.cameras, "violation_date").drop(
        "colour", "popup"
    )


def map_camera_totals_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cameras by violations for every day (hour -1) and hour, as circles for the map."""
    dataset = Dataset(spark, data_dir)
    entries = select_entry_fields(dataset.documents, *CAMERA_FIELDS, "timestamp_start")
    return layers.build_hourly_camera_circles(entries, dataset.cameras).drop(
        "colour", "popup"
    )


def map_centres_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the map centre for each day.

    The centre is the mean location of the known start cameras of that day's violations.
    """
    dataset = Dataset(spark, data_dir)
    entries = explode_entries(dataset.documents_with("camera_id_start"))
    return layers.compute_centres(entries, dataset.cameras, "violation_date")


def map_features_as_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all map layers for every day as coloured and labelled GeoJSON features."""
    dataset = Dataset(spark, data_dir)
    date_col = "violation_date"
    layers_by_name = layers.build_layers(
        explode_entries(dataset.documents_with(*FACT_COLUMNS)),
        dataset.cameras,
        date_col,
    )
    return reduce(
        DataFrame.union,
        [geojson.features(*layer, date_col) for layer in layers_by_name.items()],
    )
