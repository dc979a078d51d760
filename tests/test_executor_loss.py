"""Test that jobs recover from executor loss, which discards cached blocks and shuffle output."""

import pytest

from pacegate.plans.catalog import get_all_jobs
from tests.results import assert_matches_reference_sql


@pytest.mark.parametrize(
    "name",
    [
        "stream_detect_violations",
        "stream_repeat_offenders",
        "stream_traffic_windows",
        "publish_violation_feed",
        "ownership_groups",
        "rolling_speed_anomalies",
        "notices_to_owner_at_time",
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, odd, lose_executors, name):
    result_df = get_all_jobs()[name](spark, odd)
    lose_executors()
    assert assert_matches_reference_sql(name, result_df, odd) > 0
