import pytest

from pacegate.analytics.queries import camera_miss_rates, notices_by_tolerance
from tests.builders import CAMERAS, at, passage, run, write_tables
from tests.results import rows


def test_miss_rate_counts_vehicles_that_passed_a_camera_undetected(spark, tmp_path):
    def build_run_without_b(plate, start, end):
        return [
            passage(plate, "A", at(start), 80.0),
            passage(plate, "C", at(end), 80.0),
        ]

    passages = [
        *[
            row
            for plate in ("P", "Q", "R")
            for row in run(plate, at("08:00"), 80.0, 80.0, 80.0)
        ],
        *build_run_without_b("missed", "08:00", "08:02") * 2,
        *build_run_without_b("parked", "08:00", "11:00"),
        *build_run_without_b("cloned", "08:00", "08:00:01"),
        *build_run_without_b("reversed", "08:02", "08:00"),
        *run("turned off", at("08:00"), 80.0, 80.0),
        passage("detour", "A", at("08:00"), 80.0),
        passage("detour", "C", at("09:00"), 80.0, camera_id=5),
    ]
    colocated = (4, 11.0, 22.0, 51.0, 110)
    distant = (5, 13.0, 26.0, 120.0, 90)
    data_dir = write_tables(
        tmp_path, cameras=[*CAMERAS, colocated, distant], passages=passages
    )
    assert rows(camera_miss_rates(spark, data_dir)) == [
        (1, 50.0, 0, 0, None),
        (2, 51.0, 3, 1, 0.25),
        (3, 52.0, 0, 0, None),
        (4, 51.0, 3, 1, 0.25),
        (5, 120.0, 0, 0, None),
    ]


def test_reading_at_tolerance_boundary_produces_no_notice(spark, tmp_path):
    passages = [
        *run("P", at("08:00"), 110.0, 111.0, 92.5) * 2,
        *run("Q", at("08:00"), 111.5, float("inf")),
        passage(None, "A", at("08:00"), 200.0),
    ]
    data_dir = write_tables(tmp_path, cameras=CAMERAS, passages=passages)
    expected = [(0, 3, 2), (1, 2, 2), (2, 1, 1), (3, 0, 0)]
    assert rows(notices_by_tolerance(spark, data_dir, max_tolerance=3)) == expected
    assert rows(notices_by_tolerance(spark, data_dir, max_tolerance=0)) == expected[:1]
    with pytest.raises(ValueError, match="negative"):
        notices_by_tolerance(spark, data_dir, max_tolerance=-1)
