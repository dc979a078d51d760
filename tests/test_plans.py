"""Test the physical plan properties that determine a job's cost on a cluster."""

import re

import pytest

from pacegate.plans.catalog import get_all_jobs
from pacegate.session import overridden
from tests.results import get_physical_plan


@pytest.fixture
def planned(spark, sample):
    """Yield a function that returns a job's physical plan with auto-broadcast disabled."""
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield lambda job_name: get_physical_plan(
            get_all_jobs()[job_name](spark, sample)
        )


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    {
        "flag_instant_speeding": 0,
        "decode_camera_messages": 0,
        "decode_violation_feed": 0,
        "violations_with_cameras": 0,
        "violations_at_camera": 0,
        "top_speeds_per_day": 1,
        "map_segments_by_day": 1,
        "pair_passages_ab": 2,
        "trace_three_cameras": 3,
    }.items(),
)
def test_inputs_are_shuffled_at_most_once_without_python_udfs(planned, name, shuffles):
    plan = planned(name)
    assert count_plan_nodes(plan, "Exchange") == shuffles
    assert "Python" not in plan and "SinglePartition" not in plan


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("violations_for_plate", "EqualTo(car_plate,AOA 1)"),
        ("violations_in_date_range", "GreaterThanOrEqual(violation_date,2023-12-01)"),
        ("pair_passages_ab", "EqualTo(producer_id,A)"),
    ],
)
def test_filters_are_pushed_down(planned, name, condition):
    assert condition in "".join(re.findall("PushedFilters: .*", planned(name)))


@pytest.mark.parametrize(
    ("name", "unused"),
    [
        ("hourly_count_spikes", "measured_speed"),
        ("map_camera_totals_by_hour", "violation_id"),
        ("holiday_effect", "violation_id"),
        ("latest_record_per_vehicle", "camera_id_start"),
        ("camera_silences", "car_plate"),
        ("trace_three_cameras", "event_id"),
    ],
)
def test_unused_columns_and_nested_fields_are_pruned(planned, name, unused):
    read_schemas = "".join(re.findall("ReadSchema: .*", planned(name)))
    assert read_schemas and unused not in read_schemas


def test_top_speeds_per_day_applies_group_limit_before_shuffle(planned):
    assert count_plan_nodes(planned("top_speeds_per_day"), "WindowGroupLimit") == 2


def test_geojson_map_rescans_store_only_for_markers(planned):
    assert (
        len(
            re.findall("Location: .*violation_docs", planned("map_features_as_geojson"))
        )
        == 1
    )


def test_passages_are_salted_when_weather_is_too_large_to_broadcast(
    planned, as_if_large
):
    assert re.search(
        r"hashpartitioning\(.*station_km.*period.*_salt", planned("weather_effect")
    )
