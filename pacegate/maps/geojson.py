"""Serialize map layers as GeoJSON features (RFC 7946) for any web map or GIS to render."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit, struct, to_json

# Style and label columns exported as feature properties for each layer.
LAYER_PROPERTIES = {
    "centre": ["n_cameras"],
    "marker": ["popup"],
    "segment": ["n_violations", "colour", "popup"],
    "hotspot": ["n_violations", "colour", "radius", "popup"],
}


def _position(prefix: str = "") -> Column:
    return array(f"{prefix}longitude", f"{prefix}latitude")


def _geometry(layer: str) -> Column:
    if layer == "segment":
        geometry_type = "LineString"
        coordinates = array(_position(), _position("end_"))
    else:
        geometry_type, coordinates = "Point", _position()
    return struct(lit(geometry_type).alias("type"), coordinates.alias("coordinates"))


def features(layer: str, df: DataFrame, *group_cols: str) -> DataFrame:
    """Serialize each row of a layer to a GeoJSON string in the ``feature`` column."""
    layer_col = lit(layer).alias("layer")
    feature = struct(
        lit("Feature").alias("type"),
        _geometry(layer).alias("geometry"),
        struct(layer_col, *LAYER_PROPERTIES[layer]).alias("properties"),
    )
    return df.select(*group_cols, layer_col, to_json(feature).alias("feature"))
