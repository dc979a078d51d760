"""Tests for CSV ingestion. All owners are fictitious, and some lines are corrupted on purpose."""

import csv
import re
from datetime import UTC, date, datetime
from itertools import groupby

import pytest

from pacegate.ingest import queries as ingest
from pacegate.registry import queries as registry
from pacegate.road.queries import camera_segments, load_cameras
from pacegate.session import overridden
from pacegate.sources.dataset import Dataset
from tests.builders import CAMERAS, at, write_tables
from tests.results import assert_same_rows, list_data_files, rows, sql_rows, values

CAMERA_HEADER = "camera_id,latitude,longitude,position,speed_limit"
REGISTRY_HEADER = "car_plate,owner_name,owner_addr,vehicle_type,registration_date"
HISTORY_HEADER = (
    "violation_id,car_plate,camera_id_start,camera_id_end,"
    "timestamp_start,timestamp_end,speed_reading"
)


@pytest.fixture
def deliver(tmp_path, caplog):
    """Provide a function that writes lines to an input file and returns the data directory."""
    caplog.set_level("INFO", "pacegate")

    def write_file(file_name, *lines):
        path = tmp_path / "delivery" / file_name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines) + "\n", encoding="utf-8")
        return str(tmp_path / "delivery")

    return write_file


def test_load_cameras_overwrites_table(spark, deliver, output, caplog):
    load_cameras(
        spark, deliver("cameras.csv", CAMERA_HEADER, "9,0,0,0,50"), output=output
    )
    data_dir = deliver(
        "cameras.csv", CAMERA_HEADER, "1,-2.5,3.25,10.5,110", "2,-2.5,3.25,10.5,90"
    )
    expected = [(1, -2.5, 3.25, 10.5, 110), (2, -2.5, 3.25, 10.5, 90)]

    assert rows(load_cameras(spark, data_dir, output=output)) == expected
    assert rows(Dataset(spark, output).cameras) == expected
    assert "Loaded 2 cameras" in caplog.text


@pytest.mark.parametrize(
    ("line", "error"),
    [
        ("2,north,0,0,50", "MALFORMED_RECORD"),
        ("2,0,0,0", "MALFORMED_RECORD"),
        ("2,0,0,,50", "missing or non-finite"),
        ("2,NaN,0,0,50", "missing or non-finite"),
        ("1,5,5,5,80", "repeat a camera_id"),
    ],
)
def test_invalid_camera_file_fails_and_leaves_table_unchanged(
    spark, deliver, output, line, error
):
    load_cameras(
        spark, deliver("cameras.csv", CAMERA_HEADER, "9,0,0,0,50"), output=output
    )
    invalid_data_dir = deliver("cameras.csv", CAMERA_HEADER, "1,0,0,0,50", line)
    with pytest.raises(Exception, match=error):
        load_cameras(spark, invalid_data_dir, output=output)
    assert values(Dataset(spark, output).cameras, "camera_id") == [9]


def test_rejects_file_missing_required_column(spark, deliver):
    with pytest.raises(ValueError, match="speed_limit"):
        load_cameras(
            spark, deliver("cameras.csv", "camera_id,latitude,longitude,position")
        )


def test_single_camera_has_no_segment(spark, tmp_path):
    assert (
        rows(camera_segments(spark, write_tables(tmp_path, cameras=CAMERAS[:1]))) == []
    )


def test_keeps_latest_registration_and_breaks_ties_by_file_order(
    spark, deliver, output, caplog
):
    data_dir = deliver(
        "vehicle_registrations.csv",
        REGISTRY_HEADER,
        "P,First,Here,SUV,2024-01-31T07:00:00",
        'P,"Ann ""Al"", Jr","1 Main St\nFlat 2",,2024-01-31T08:00:00Z',
        "P,Same Date,There,SUV,2024-01-31T08:00:00.000",
        "P,Older,There,SUV,2020-01-01T00:00:00",
        '"",Empty Plate,"",Truck,2024-01-31T09:00:00',
        ",No Plate,There,SUV,2024-01-31T09:00:00",
        "P,No Such Day,There,SUV,2025-02-30T00:00:00",
    )
    expected = [
        ("", "Empty Plate", "", "Truck", at("09:00")),
        ("P", 'Ann "Al", Jr', "1 Main St\nFlat 2", None, at("08:00")),
    ]
    for _ in range(2):
        assert (
            rows(registry.load_vehicle_registry(spark, data_dir, output=output))
            == expected
        )

    rejected_df = spark.read.parquet(f"{output}/rejected_registrations.parquet")
    assert rows(rejected_df, "row_no", "reason") == [
        (6, "no plate"),
        (7, "invalid date"),
    ]
    assert "'n_inserted': 2, 'n_updated': 1, 'n_ignored': 2" in caplog.text


def test_upsert_updates_owner_only_if_registration_is_strictly_newer(
    spark, deliver, output
):
    def write_registrations(owner, **years):
        lines = [
            f"{plate},{owner},Here,SUV,{year}-01-01T00:00:00"
            for plate, year in years.items()
        ]
        return deliver("vehicle_registrations.csv", REGISTRY_HEADER, *lines)

    initial_dir = write_registrations(
        "Old", absent=2020, equal=2020, newer=2020, older=2020
    )
    registry.load_vehicle_registry(spark, initial_dir, output=output)
    update_dir = write_registrations(
        "New", equal=2020, newer=2021, older=2019, unseen=2000
    )

    merged_df = registry.merge_registry_update(spark, update_dir, output=output)
    assert rows(merged_df, "car_plate", "owner_name", "merge_action") == [
        ("absent", "Old", "unchanged"),
        ("equal", "Old", "unchanged"),
        ("newer", "New", "updated"),
        ("older", "Old", "unchanged"),
        ("unseen", "New", "inserted"),
    ]
    rerun_df = registry.merge_registry_update(spark, update_dir, output=output)
    assert set(values(rerun_df, "merge_action")) == {"unchanged"}
    registry_df = spark.read.parquet(f"{output}/vehicle_registry.parquet")
    assert rows(registry_df) == rows(merged_df.drop("merge_action"))


def test_history_load_overwrites_store_with_one_record_per_day(
    spark, deliver, output, caplog
):
    initial_dir = deliver(
        "historic_violations.csv", HISTORY_HEADER, "x,Q,1,2,2020-01-01T08:00:00,,99"
    )
    ingest.load_historic_violations(spark, initial_dir, output=output)
    data_dir = deliver(
        "historic_violations.csv",
        HISTORY_HEADER,
        "a,P,1,2,2024-01-31T23:59:30,2024-02-01T00:00:10,120.5",
        "b,P, 01 ,2,2024-01-31T23:59:30Z,2024-02-01T00:00:10.0,120.50",
        "c,P,1,,2024-01-31T08:00:00,,",
        "d,P,1,2,,2024-01-31T08:00:00,99",
        "e,P,1,2,2024-01-31T08:00:00,,fast",
    )
    loaded_df = ingest.load_historic_violations(spark, data_dir, output=output)

    assert rows(loaded_df, "timestamp_start", "camera_id_end", "measured_speed") == [
        (at("08:00"), None, None),
        (at("23:59:30"), 2, 120.5),
    ]
    assert len(set(values(loaded_df, "violation_id"))) == 2
    records = rows(Dataset(spark, output).documents, "car_plate", "violation_date")
    assert records == [("P", date(2024, 1, 31))]
    assert any(
        "_date=2024-01-31/" in file
        for file in list_data_files(output, "violation_docs")
    )
    rejected_df = spark.read.parquet(f"{output}/rejected_history.parquet")
    assert values(rejected_df, "reason") == [
        "invalid speed_reading",
        "no timestamp_start",
    ]
    assert "Loaded 2 past violations" in caplog.text


def read_with_python(data_dir):
    """Return the valid passages and the invalid line count, using Python's CSV reader."""

    def parse_or_none(text, pattern, convert):
        try:
            return (
                convert(text) if re.fullmatch(pattern, text or "", re.ASCII) else None
            )
        except ValueError:
            return None

    valid_rows, n_invalid = [], 0
    lines = sql_rows(
        data_dir, "SELECT file_name, line_id, line_text FROM camera_file_lines"
    )
    for file_name, file_lines in groupby(lines, lambda line: line[0]):
        header, *records = [next(csv.reader([text or ""])) for *_, text in file_lines]
        for fields in records:
            row = dict(zip([column.strip(" ") for column in header], fields))
            batch_id = parse_or_none(row.get("batch_id"), r"\d{1,18}", int)
            time_pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?Z?"
            timestamp = parse_or_none(
                row.get("timestamp"), time_pattern, datetime.fromisoformat
            )
            if batch_id is None or timestamp is None or len(fields) != len(header):
                n_invalid += 1
                continue
            camera_id = parse_or_none(row.get("camera_id"), r"\d{1,18}", int)
            speed = parse_or_none(row.get("speed_reading"), r"-?\d+(\.\d+)?", float)
            event_id = row.get("event_id") or None
            plate = row.get("car_plate") or None
            valid_rows.append(
                (
                    file_name,
                    event_id,
                    batch_id,
                    plate,
                    camera_id,
                    timestamp.replace(tzinfo=UTC),
                    speed,
                )
            )
    return valid_rows, n_invalid


@pytest.mark.parametrize("fixtures", [["sample"], ["odd", "as_if_large"]])
def test_camera_export_parsing_matches_python_csv_reader(
    spark, output, request, fixtures
):
    data_dir, *_ = map(request.getfixturevalue, fixtures)
    valid_rows, n_invalid = read_with_python(data_dir)
    assert valid_rows and n_invalid
    assert_same_rows(
        rows(ingest.load_camera_files(spark, data_dir, output=output)), valid_rows
    )
    assert spark.read.parquet(f"{output}/rejected_lines.parquet").count() == n_invalid


def test_exports_split_across_partitions_can_be_loaded_and_published(
    spark, deliver, output
):
    deliver(
        "camera_files/camera_event_A.csv",
        " batch_id , car_plate ,timestamp",
        *[f"{batch_id},P,2024-01-31T08:00:00" for batch_id in range(200)],
    )
    data_dir = deliver(
        "camera_files/camera_event_B_00001.csv",
        "timestamp,lane,car_plate,batch_id",
        '2024-01-31T08:01:00,2,"P,Q",200',
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        loaded_df = ingest.load_camera_files(spark, data_dir, output=output)
    assert values(loaded_df, "batch_id") == list(range(201))

    messages = rows(ingest.publish_passage_messages(spark, output), "topic", "msg_key")
    assert messages == [("camera_event_a", "P")] * 200 + [("camera_event_b", "P,Q")]
