"""Tests for attributing road-wide violation spikes to individual cameras."""

from pacegate.analytics.queries import cameras_behind_spikes
from tests.builders import CAMERAS, DAY, at, entry, write_tables
from tests.results import rows


def test_spike_shares_sum_to_one_when_one_camera_count_decreases(spark, tmp_path):
    cameras_by_hour = {"08:00": [3, 3, 1], "09:00": [1, 1, 1, 2, 2, 2, 2, 2, 2]}
    violations = [
        entry(None, at(hour), camera_id_start=camera_id)
        for hour, camera_ids in cameras_by_hour.items()
        for camera_id in camera_ids
    ]
    data_dir = write_tables(
        tmp_path, cameras=CAMERAS, violation_docs=[(1, "P", DAY, violations)]
    )
    shares = rows(cameras_behind_spikes(spark, data_dir), "camera_id", "share_of_rise")
    assert shares == [(1, 0.25), (2, 0.75)]
