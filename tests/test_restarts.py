"""Test that streaming jobs match reference SQL on edge cases regardless of restarts or batching."""

import pytest

from pacegate.plans.catalog import get_area_jobs
from pacegate.streaming.queries import stream_resume_after_stop
from tests.results import assert_matches_reference_sql, list_data_files, rows

FEED_JOBS = {
    "stream_count_panel",
    "stream_speed_panel",
    "stream_dedupe_feed",
    "stream_hourly_hotspots",
    "stream_repeat_offenders",
}
RESUMABLE_JOBS = [
    name for name in get_area_jobs("streaming") if name != "stream_resume_after_stop"
]


def test_resume_after_stop_reads_each_passage_once_and_is_idempotent(
    spark, odd, output
):
    result = stream_resume_after_stop(spark, odd, output=output)
    assert_matches_reference_sql("stream_resume_after_stop", result, odd)
    rows_before = rows(result)
    files_before = list_data_files(output, "violation_docs")

    assert rows(stream_resume_after_stop(spark, odd, output=output)) == rows_before
    assert list_data_files(output, "violation_docs") == files_before
    sent_passages = spark.read.parquet(f"{odd}/passages.parquet").dropna(
        subset="sent_at"
    )
    assert (
        spark.read.parquet(f"{output}/progress/restart/inbox").count()
        == sent_passages.count()
    )
