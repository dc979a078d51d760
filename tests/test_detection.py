"""Test the enforcement rules against hand-computed results. Speed limits are 110, 110 and 90."""

import math
from datetime import timedelta

import pytest

from pacegate.detection import queries, segments, traces
from pacegate.detection.readings import Feeds
from pacegate.sources.dataset import Dataset
from tests.builders import CAMERAS, DAY, at, passage, run, write_tables
from tests.results import assert_same_rows, rows, values

NEXT_DAY = DAY + timedelta(days=1)
RESULT_COLUMNS = [
    "car_plate",
    "violation_date",
    "camera_id_start",
    "camera_id_end",
    "measured_speed",
]

PASSAGES = [
    *run("full window", at("08:00"), 120.0, 115.0),
    passage("full window", "C", at("08:11"), 80.0),
    *run("too slow", at("08:00"), 120.0, 100.0),
    passage("too slow", "C", at("08:11:00.000001"), 80.0),
    *run("at the limit", at("08:00"), 110.0, 110.0, 70.0),
    *run("same instant", at("08:00"), 130.0),
    passage("same instant", "B", at("08:00"), 90.0),
    passage("same instant", "C", at("08:01"), 90.0),
    *run("midnight", at("23:59:30"), 120.0, 120.0, 60.0),
    *run("read twice", at("08:00"), 120.0, 100.0, 80.0) * 2,
    passage("read twice", "A", at("08:00:10"), 118.0),
    *run("no reading", at("08:00"), math.nan, None, 95.0),
    passage("unknown camera", "A", at("08:00"), 200.0, camera_id=9),
    *run("unknown camera", at("08:00"), 0.0, 100.0, 60.0)[1:],
    passage("brakes", "A", at("08:00:00"), 100.0),
    passage("brakes", "B", at("08:00:20"), 100.0),
    passage("brakes", "C", at("08:01:20"), 70.0),
]

EXPECTED_TRACE_VIOLATIONS = [
    ("full window", DAY, 1, None, 120.0),
    ("full window", DAY, 1, 2, 117.5),
    ("full window", DAY, 2, None, 115.0),
    ("full window", DAY, 2, 3, 97.5),
    ("midnight", DAY, 1, None, 120.0),
    ("midnight", NEXT_DAY, 1, 2, 120.0),
    ("midnight", NEXT_DAY, 2, None, 120.0),
    ("no reading", DAY, 3, None, 95.0),
    ("read twice", DAY, 1, None, 118.0),
    ("read twice", DAY, 1, None, 120.0),
]


@pytest.fixture(scope="module")
def road(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("road"), cameras=CAMERAS, passages=PASSAGES
    )


def detect_trace_violations(spark, data_dir, **options):
    dataset = Dataset(spark, data_dir)
    return traces.violations(
        Feeds.split(dataset.passages), dataset.cameras, **options
    ).distinct()


def test_trace_detection_evaluates_only_complete_runs(spark, road):
    unknown_camera_row = ("unknown camera", DAY, 9, 2, 150.0)
    assert rows(detect_trace_violations(spark, road), *RESULT_COLUMNS) == [
        *EXPECTED_TRACE_VIOLATIONS,
        unknown_camera_row,
    ]


def test_any_rule_detection_includes_incomplete_runs(spark, road):
    incomplete_run_rows = [
        ("same instant", DAY, 1, None, 130.0),
        ("too slow", DAY, 1, None, 120.0),
    ]
    assert (
        rows(queries.detect_violations_any_rule(spark, road), *RESULT_COLUMNS)
        == EXPECTED_TRACE_VIOLATIONS + incomplete_run_rows
    )
    missed_df = queries.speeding_missed_by_traces(spark, road)
    assert values(missed_df, "car_plate") == ["same instant", "too slow"]


def test_join_produces_a_trace_for_every_passage_combination(spark, road):
    assert (
        values(queries.trace_three_cameras(spark, road), "car_plate").count(
            "read twice"
        )
        == 12
    )
    assert (
        values(queries.pair_passages_ab(spark, road), "car_plate").count("read twice")
        == 6
    )


def test_longer_join_window_matches_more_runs(spark, road):
    traces_df = queries.trace_three_cameras(spark, road, window_minutes=11)
    assert "too slow" in values(traces_df, "car_plate")


@pytest.mark.parametrize("minutes", [0, -10])
def test_rejects_non_positive_join_window(spark, road, minutes):
    with pytest.raises(ValueError, match="longer than zero"):
        queries.trace_three_cameras(spark, road, window_minutes=minutes)


def test_distance_speed_method_detects_speeders_who_brake_at_cameras(spark, road):
    dataset = Dataset(spark, road)
    expected = [("brakes", DAY, 1, 2, 180.0)]
    for df in (
        detect_trace_violations(spark, road, method="distance_speed"),
        segments.violations(dataset.passages, dataset.cameras, method="distance_speed"),
    ):
        assert_same_rows(
            rows(df.filter("violation_type = 'average'"), *RESULT_COLUMNS), expected
        )
    braking_df = queries.camera_braking_vehicles(spark, road)
    assert_same_rows(rows(braking_df), [("brakes", 2, 1, 0.5, 180.0)])


def test_violation_ids_are_unique_and_deterministic(spark, odd, output):
    first_result = rows(queries.detect_violations_any_rule(spark, odd, output=output))
    assert (
        rows(queries.detect_violations_any_rule(spark, odd, output=output))
        == first_result
    )
    assert len({row[0] for row in first_result}) == len(first_result)
