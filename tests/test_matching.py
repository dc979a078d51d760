"""Tests for the on-disk streaming state of passages awaiting a match."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from pacegate.records.store import ViolationStore
from pacegate.streaming import matching, queries, sinks
from tests.builders import at, passage, run
from tests.results import rows, values
from tests.test_live import SPEEDING_AT_A, LEGAL_SPEEDS, LiveJobHarness


@pytest.fixture
def road(spark, tmp_path):
    return LiveJobHarness(spark, tmp_path)


def get_stateful_operators(harness, checkpoint):
    path = f"{harness.options['output']}/progress/{checkpoint}"
    return rows(harness.spark.read.format("state-metadata").load(path), "operatorName")


def test_detection_uses_one_stateful_operator_and_evicts_expired_passages(road):
    for day in (0, 3, 6, 9):
        road.send(*run(f"DAY {day}", at("08:00", day), *SPEEDING_AT_A))
    assert road.run(batch_mb=0.001).count() == 4

    assert get_stateful_operators(road, "detection/store") == [("dedupe",)]
    (latest_batch_dir,) = Path(road.options["output"]).glob(
        "progress/detection/held/*/batch=3"
    )
    buffered_df = road.spark.read.parquet(str(latest_batch_dir.parent))
    assert values(buffered_df, "car_plate") == ["DAY 6"] * 3 + ["DAY 9"] * 3


def test_failure_after_compacting_buffered_passages_loses_no_data(road, monkeypatch):
    def failing_add(store, violations):
        raise OSError("store is down")

    monkeypatch.setattr(matching, "MAX_HELD_PARTS", 1)
    monkeypatch.setattr(sinks, "WRITE_ATTEMPTS", 1)
    passage_a, passage_b, passage_c = run("FAST", at("08:00"), *SPEEDING_AT_A)
    road.send(passage_a, passage_c, *run("OTHER", at("08:00"), *LEGAL_SPEEDS))
    road.run()

    road.send(passage_b)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="is down"
    ):
        patch.setattr(ViolationStore, "add", failing_add)
        road.run()
    assert values(road.run(), "car_plate") == ["FAST"]


def test_road_rule_uses_one_stateful_operator_and_deduplicates_violations(road):
    def detect_violation_types():
        return values(road.run(queries.stream_any_rule_violations), "violation_type")

    entry = passage("FAST", "A", at("08:00"), 120.0)
    road.send(entry, passage("FAST", "B", at("08:00:20"), 80.0))
    assert detect_violation_types() == ["average", "instantaneous"]

    road.send(
        entry,
        {**entry, "producer_id": "C"},
        passage("FAST", "B", at("08:00:20"), 130.0),
    )
    assert detect_violation_types() == ["average", "instantaneous", "instantaneous"]
    assert get_stateful_operators(road, "road_rule/violations") == [("dedupe",)]
