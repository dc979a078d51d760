"""Test the crash risk and signage impact reports on synthetic traffic with known behaviour."""

from datetime import timedelta
from statistics import pstdev

import pytest

from pacegate.analytics.queries import (
    crash_black_spots,
    route_crash_risk,
    signage_impact,
)
from tests import odd_tables
from tests.builders import CAMERAS, DAY, at, entry, passage, write_tables
from tests.results import assert_same_rows, rows, values

# The speed limit is 110 at cameras 1 and 2, and drops to 90 at camera 3. Each plate maps to its
# three speed readings and its travel times in seconds over the two 1 km segments.
VEHICLES = {
    "CALM": ([100.0, 98.0, 84.0], [36, 40]),
    "RASH": ([112.0, 108.0, 92.0], [36, 20]),
    "CLONED": ([100.0, 100.0, 100.0], [1, 1]),
    "MISREAD": ([0.0, 999.9, -5.0], [36, 36]),
}


@pytest.fixture(scope="module")
def road(spark, tmp_path_factory):
    passages = [
        passage(
            plate,
            feed,
            at("08:00") + timedelta(seconds=sum(seconds[:index])),
            speeds[index],
        )
        for plate, (speeds, seconds) in VEHICLES.items()
        for index, feed in enumerate("ABC")
    ]
    entries = [
        entry("v", at("08:00"), camera_id_start=camera_id)
        for camera_id in (1, 2, 3, 3, 3)
    ]
    tables = {
        "cameras": CAMERAS,
        "passages": passages,
        "violation_docs": [(1, "P", DAY, entries)],
    }
    return write_tables(tmp_path_factory.mktemp("road"), **tables)


def test_segment_with_high_speed_and_variance_ranks_riskiest(spark, road):
    indicators = [
        "fatal_risk_ratio",
        "speed_spread",
        "hard_braking_share",
        "violations_per_km",
    ]
    ranked = rows(
        route_crash_risk(spark, road), "risk_rank", "camera_id_start", *indicators
    )
    high_risk_metrics = (90**4 + 180**4) / (2 * 90**4), pstdev([90.0, 180.0]), 0.5, 3.0
    assert_same_rows(ranked, [(1, 2, *high_risk_metrics), (2, 1, 1.0, 0.0, 0.0, 1.0)])


def test_sign_effect_is_relative_to_control_segments(spark, road):
    columns = [
        "limit_change",
        "avg_speed_change",
        "speed_effect",
        "standard_error",
        "compliance",
    ]
    assert_same_rows(
        rows(signage_impact(spark, road), *columns, "violation_ratio"),
        [(-20, -15.0, -12.0, 2**0.5, 0.6, 3.0), (0, -3.0, None, None, None, 1.0)],
    )


def test_invalid_traversals_are_counted_with_configurable_speed_thresholds(spark, road):
    columns = ["camera_id_start", "n_traversals", "n_interrupted", "n_implausible"]
    assert rows(route_crash_risk(spark, road), *columns) == [(1, 2, 0, 2), (2, 2, 0, 2)]
    custom_result = route_crash_risk(spark, road, min_speed=95, max_speed=4000)
    assert rows(custom_result, *columns) == [(1, 3, 0, 1), (2, 2, 1, 1)]


def build_trip_passages(
    plate, start_camera, end_camera, travel_seconds, speeds=(100.0, 100.0)
):
    times = at("08:00"), at("08:00") + timedelta(seconds=travel_seconds)
    return [
        passage(plate, "A", *reading, camera_id=camera_id)
        for camera_id, *reading in zip((start_camera, end_camera), times, speeds)
    ]


# Three segments: 1 km, 40 km ending in a lower speed limit, and 1 km with no traffic.
LONG_ROAD_CAMERAS = [
    (1, 0.0, 0.0, 0.0, 110),
    (2, 0.0, 0.0, 1.0, 110),
    (3, 0.0, 0.0, 41.0, 100),
    (4, 0.0, 0.0, 42.0, 70),
]


def test_cloned_plate_does_not_make_long_compliant_segment_riskiest(spark, tmp_path):
    passages = build_trip_passages("CLONE", 2, 3, 576)
    for n in range(30):
        passages += build_trip_passages(
            f"SHORT {n}", 1, 2, 24 + n % 2 * 12
        ) + build_trip_passages(f"LONG {n}", 2, 3, 1500, (100.0, 95.0))
    data_dir = write_tables(
        tmp_path, cameras=LONG_ROAD_CAMERAS, passages=passages, violation_docs=[]
    )

    ranked = rows(
        route_crash_risk(spark, data_dir),
        "camera_id_start",
        "n_traversals",
        "risk_rank",
    )
    assert [row[:2] for row in ranked] == [(1, 30), (2, 31), (3, 0)] and ranked[0][
        2
    ] == 1
    assert_same_rows(
        rows(
            signage_impact(spark, data_dir),
            "limit_change",
            "n_sites",
            "n_observations",
            "compliance",
        ),
        [(-30, 1, 0, None), (-10, 1, 31, 15 / 31), (0, 1, 30, None)],
    )


def test_crash_is_counted_once_on_segment_ending_at_next_camera(spark, tmp_path):
    noon = at("12:00")
    reports = [
        *[(noon, 41.5, severity) for severity in ("slight", " FATAL ")],
        *[(None, 42.0, "damage")] * 2,
        (at("13:00"), 41.5, None),
        (noon, 41.0, "serious"),
        *[(noon, position, "fatal") for position in (None, float("nan"), 0.0, 42.1)],
    ]
    crashes = [(i, *report) for i, report in enumerate(reports)]
    data_dir = write_tables(
        tmp_path,
        cameras=LONG_ROAD_CAMERAS,
        passages=[],
        violation_docs=[],
        crashes=crashes,
    )
    columns = [
        "risk_rank",
        "camera_id_end",
        "n_crashes",
        "n_severe_crashes",
        "crash_ratio",
    ]
    assert_same_rows(
        rows(route_crash_risk(spark, data_dir), *columns),
        [
            (1, 4, 4, 1, 9 / (5 + 5 / 42)),
            (2, 2, 0, 0, 5 / (5 + 5 / 42)),
            (3, 3, 1, 1, 6 / (5 + 200 / 42)),
        ],
    )


def test_black_spot_is_half_kilometre_with_most_crashes(spark, tmp_path):
    positions = [5.0, 5.5, 5.5, 20.0, 20.2, 20.499, 30.0, 40.9, 41.1]
    crashes = [
        (i, at("08:00", i), km, "fatal" if i == 4 else None)
        for i, km in enumerate(positions)
    ]
    data_dir = write_tables(tmp_path, cameras=LONG_ROAD_CAMERAS, crashes=crashes)
    assert rows(crash_black_spots(spark, data_dir)) == [
        (2, 3, 20.0, 20.499, 3, 1, 3 / 8, 30.0),
        (3, 4, 41.1, 41.1, 1, 0, 1.0, 2.0),
    ]


def test_recorded_sign_effect_excludes_road_wide_slowdown(spark, tmp_path):
    daily_speeds = {
        "A": [(100.0, 104.0), (97.0, 101.0)],
        "B": [(108.0, 112.0), (100.0, 104.0)],
    }
    passages = [
        passage(f"{feed} {speed}", feed, at("08:00", day), speed)
        for feed, days in daily_speeds.items()
        for day, speeds in enumerate(days)
        for speed in (*speeds, 999.9)
    ]
    next_day = DAY + timedelta(days=1)
    signs = [
        (1, 50.5, " Speed_Display", next_day, None),
        (2, 51.0, "speed_display", next_day, None),
        (3, 49.0, "always_there", None, None),
        (4, 49.0, "never_there", next_day, next_day),
    ]
    data_dir = write_tables(
        tmp_path,
        cameras=CAMERAS,
        passages=passages,
        violation_docs=[],
        road_signs=signs,
    )
    recorded_signs = signage_impact(spark, data_dir).filter(
        "sign_kind != 'limit_change'"
    )
    count_columns = ["sign_kind", "n_sites", "n_observations", "n_set_aside"]
    effect_columns = [
        "avg_speed_change",
        "speed_effect",
        "standard_error",
        "speeding_share_effect",
    ]
    assert_same_rows(
        rows(recorded_signs, *count_columns, *effect_columns),
        [("speed_display", 1, 4, 2, -8.0, -5.0, 8**0.5, -0.5)],
    )


def test_risk_and_signage_cover_all_segments_and_same_traversals_on_edge_cases(
    spark, odd, as_if_large
):
    risk = route_crash_risk(spark, odd)
    signs = signage_impact(spark, odd).cache()
    limit_changes = signs.filter("sign_kind = 'limit_change'")
    assert (
        sum(values(risk, "n_traversals"))
        == sum(values(limit_changes, "n_observations"))
        > 0
    )
    assert values(risk, "risk_rank") == list(range(1, len(odd_tables.CAMERAS)))
    assert sum(values(limit_changes, "n_sites")) == len(odd_tables.CAMERAS) - 1
    assert sum(values(risk, "risk_score")) == pytest.approx(0, abs=1e-9)
    assert sum(values(risk, "n_crashes")) > 0 and signs.count() > limit_changes.count()
