"""Test that replay streams a full archive exactly once in arrival order, even if it is unsorted."""

from datetime import timedelta
from random import Random

import pytest
from pyspark import SparkContext

from pacegate.streaming import replay
from pacegate.streaming.replay import Replay
from pacegate.streaming.runner import run_streams
from tests.builders import at, frame
from tests.results import values

MINUTES = list(range(60))


@pytest.fixture
def archive(spark, tmp_path):
    arrivals = [(minute, at("08:00") + timedelta(minutes=minute)) for minute in MINUTES]
    shuffled = Random(8).sample([*arrivals, (-1, None)], len(arrivals) + 1)
    return Replay(
        frame(spark, "minute INT, arrival TIMESTAMP", shuffled),
        "arrival",
        str(tmp_path),
    )


def collect_batches(archive, deliveries):
    batches = []
    writer = archive.stream().writeStream.foreachBatch(
        lambda batch_df, _: batches.append(values(batch_df, "minute"))
    )
    run_streams(
        archive.rows.sparkSession,
        {"seen": writer},
        archive.folder,
        deliveries=deliveries,
    )
    return batches


def test_large_archive_is_split_into_more_than_minimum_batches(archive, monkeypatch):
    monkeypatch.setattr(replay, "ROWS_PER_DELIVERY", 6)
    batches = collect_batches(archive, archive.deliveries(at_least=2))
    assert len(batches) == 10 and sum(batches, []) == MINUTES


def test_batch_size_respects_rows_per_core_limit(archive, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 4)
    monkeypatch.setattr(replay, "ROWS_PER_CORE", 5)
    batches = collect_batches(archive, archive.deliveries(at_least=1))
    assert [len(batch) for batch in batches] == [20] * 3 and sum(batches, []) == MINUTES


def test_far_future_arrival_does_not_skew_batch_sizes(spark, tmp_path):
    arrivals = [
        (minute, at("08:00", 27_000 if minute == 59 else minute)) for minute in MINUTES
    ]
    archive = Replay(
        frame(spark, "minute INT, arrival TIMESTAMP", arrivals),
        "arrival",
        str(tmp_path),
    )
    assert [
        len(batch) for batch in collect_batches(archive, archive.deliveries(4))
    ] == [15] * 4


def test_replay_resumes_after_last_delivered_batch(archive):
    before_stop = collect_batches(archive, archive.deliveries(2, until=at("08:20")))
    before_crash = collect_batches(archive, archive.deliveries(4)[:1])
    after_recovery = collect_batches(archive, archive.deliveries(2))

    assert sum(before_stop, []) == MINUTES[:20]
    assert sum(before_crash + after_recovery, []) == MINUTES[20:]
    assert archive.deliveries(2) == []
