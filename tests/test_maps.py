import json

import pytest

from pacegate.maps import queries
from tests.builders import CAMERAS, DAY, at, entry, write_tables
from tests.results import list_data_files, rows, values

AVERAGE_SPEED_VIOLATION = {
    "violation_type": "average",
    "camera_id_end": 2,
    "timestamp_end": at("09:01:02.9"),
}


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Write 100 average-speed violations at 09:00 and a few instantaneous ones at 08:00."""
    violations = [entry("a", at("09:00"), **AVERAGE_SPEED_VIOLATION)] * 100 + [
        entry("i", at("08:00"), None)
    ] * 4
    violations += [entry("unknown camera", at("08:00"), camera_id_start=9), None]
    data_dir = tmp_path_factory.mktemp("stored")
    return write_tables(
        data_dir, cameras=CAMERAS, violation_docs=[(1, "P", DAY, violations)]
    )


def test_all_layers_are_filtered_by_hour_and_written(spark, stored, output):
    features_df = queries.build_violation_map(
        spark, stored, output=output, day=str(DAY), hour=8
    )
    assert rows(features_df, "layer", "latitude", "n_violations", "radius") == [
        ("centre", 10.0, None, None),
        ("hotspot", 10.0, 4, 6.0),
        *[("marker", 10.0, None, None)] * 4,
    ]
    for layer, expected_count in {
        "centre": 1,
        "hotspot": 1,
        "marker": 4,
        "segment": 0,
    }.items():
        assert (
            spark.read.parquet(f"{output}/day_map/{layer}.parquet").count()
            == expected_count
        )


def test_day_without_violations_is_logged(spark, stored, caplog):
    assert rows(queries.build_violation_map(spark, stored, day="2024-02-01")) == []
    assert "No violations on 2024-02-01" in caplog.text


def test_rejects_malformed_date(spark, stored):
    with pytest.raises(ValueError, match="yyyy-MM-dd"):
        queries.build_violation_map(spark, stored, day="31-01-2024")


def test_markers_are_labelled_even_with_null_speed_and_partitioned_by_date(
    spark, stored, output
):
    markers_df = queries.map_markers_all_days(spark, stored, output=output)
    assert set(values(markers_df, "popup")) == {
        "Camera: 1 | Plate: P | Type: instantaneous | Time: 08:00:00 | Speed: -",
        "Camera: 2 | Plate: P | Type: average | Time: 09:01:02 | Speed: 130.0",
    }
    assert all(
        f"violation_date={DAY}/" in file
        for file in list_data_files(output, "map_markers")
    )


def test_geojson_puts_longitude_first_and_colours_by_count(spark, stored):
    by_layer = {}
    for day, layer, geojson in rows(queries.map_features_as_geojson(spark, stored)):
        feature = json.loads(geojson)
        assert (day, feature["type"], feature["properties"]["layer"]) == (
            DAY,
            "Feature",
            layer,
        )
        by_layer.setdefault(layer, []).append(feature)

    assert len(by_layer["marker"]) == 104
    [centre], [segment] = by_layer["centre"], by_layer["segment"]
    assert centre["geometry"] == {"type": "Point", "coordinates": [20, 10]}
    assert segment["geometry"] == {
        "type": "LineString",
        "coordinates": [[20, 10], [22, 11]],
    }
    circles = [feature["properties"] for feature in by_layer["hotspot"]]
    almost_green, yellow = "#0aff00", "#ffff00"
    assert [(circle["radius"], circle["colour"]) for circle in circles] == [
        (6, almost_green),
        (14, yellow),
    ]
