"""Tests for streaming jobs on live topics, using a local directory as the broker."""

import os
import signal
from datetime import timedelta
from pathlib import Path
from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pacegate.detection.readings import MATCH_WINDOW
from pacegate.ingest.queries import publish_passage_messages
from pacegate.plans.queries import publish_then_detect
from pacegate.records.store import ViolationStore
from pacegate.sources import schemas, topics
from pacegate.sources.dataset import Dataset
from pacegate.streaming import queries, sinks
from tests.builders import (
    CAMERAS,
    TICK,
    build_arrow_table,
    at,
    camera_messages,
    passage,
    run,
    write_tables,
)
from tests.results import list_data_files, rows, values

ONE_DAY = timedelta(days=1)
LEGAL_SPEEDS = (80.0, 80.0, 80.0)
SPEEDING_AT_A = (120.0, 80.0, 80.0)


class LiveJobHarness:
    """Test harness with a three-camera dataset, camera topics and one job's output directory."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.data = write_tables(
            base_dir / "data", cameras=CAMERAS, vehicle_registrations=[]
        )
        self.options = {
            "broker": str(base_dir / "broker"),
            "output": str(base_dir / "output"),
        }

    def send(self, *passages, messages=()):
        table = build_arrow_table(
            schemas.MESSAGES_SCHEMA, [*camera_messages(list(passages)), *messages]
        )
        with_partition_col = table.append_column("name", table["topic"])
        pq.write_to_dataset(
            with_partition_col, self.options["broker"], partition_cols=["name"]
        )

    def run(self, job=queries.stream_detect_violations, **options):
        return job(self.spark, self.data, **self.options, **options)

    def held(self, checkpoint):
        """Return the state store keys of all of a job's stateful operators as one string."""
        path = f"{self.options['output']}/progress/{checkpoint}"
        operators_df = self.spark.read.format("state-metadata").load(path)
        state_keys = []
        for operator_id, operator_name in set(
            rows(operators_df, "operatorId", "operatorName")
        ):
            reader = self.spark.read.format("statestore").option(
                "operatorId", operator_id
            )
            for side in ["left", "right"] if "Join" in operator_name else ["none"]:
                state_keys += (
                    reader.option("joinSide", side).load(path).select("key").collect()
                )
        return str(state_keys)


@pytest.fixture
def road(spark, tmp_path):
    return LiveJobHarness(spark, tmp_path)


def test_violation_is_stored_by_batch_that_completes_run(road, tmp_path, capsys):
    passage_a, passage_b, passage_c = run("FAST", at("08:00"), *SPEEDING_AT_A)
    road.send(passage_c, passage_a)
    assert (
        rows(road.run())
        == rows(Dataset(road.spark, road.options["output"]).documents)
        == []
    )

    road.send(passage_b, passage_a)
    stored_rows = rows(road.run(echo=True))
    assert [row[1:] for row in stored_rows] == [
        (
            "FAST",
            at("08:00").date(),
            "instantaneous",
            1,
            None,
            at("08:00"),
            None,
            120.0,
            110,
        )
    ]
    assert "FAST" in capsys.readouterr().out

    files = list_data_files(road.options["output"], "violation_docs")
    assert rows(road.run(progress=str(tmp_path / "from the start"))) == stored_rows
    assert list_data_files(road.options["output"], "violation_docs") == files


def test_accepts_passages_up_to_one_day_late_then_evicts_state(road):
    def build_slowest_run(plate, late_feed):
        """Build a run with passages a full match window apart, passing ``late_feed`` at 08:00."""
        start = at("08:00") - "ABC".index(late_feed) * MATCH_WINDOW
        return [
            passage(plate, feed, start + index * MATCH_WINDOW, SPEEDING_AT_A[index])
            for index, feed in enumerate("ABC")
        ]

    passages = [
        row for feed in "ABC" for row in build_slowest_run(f"LATE {feed}", feed)
    ]
    late = [row for row in passages if row["passed_at"] == at("08:00")]
    too_late, *on_time = build_slowest_run("TOO LATE", "A")
    latest_passages = [passage("OTHER", feed, at("08:00", 1), 80.0) for feed in "ABC"]
    road.send(*[row for row in passages if row not in late], *on_time, *latest_passages)
    road.run()
    road.send(*latest_passages)
    road.run()
    assert "TOO LATE" in road.held("detection/store")

    road.send(
        *[{**row, "sent_at": at("08:00", 1)} for row in late],
        {**too_late, "sent_at": at("08:00", 1) + TICK},
        *run("RECENT", at("10:00", 1), *LEGAL_SPEEDS),
    )
    road.run()
    road.send(*run("RECENT", at("11:00", 1), *LEGAL_SPEEDS))
    assert values(road.run(), "car_plate") == ["LATE A", "LATE B", "LATE C"]

    state_keys = road.held("detection/store")
    assert "RECENT" in state_keys and "LATE" not in state_keys


def test_topic_lagging_by_days_causes_no_data_loss(road):
    job = queries.stream_any_rule_violations
    road.send(
        *run("EARLY", at("07:00"), *LEGAL_SPEEDS),
        passage("FAST", "A", at("08:00"), 80.0),
    )
    for days in (3, 4):
        road.send(passage("OTHER", "A", at("08:00", days), 80.0))
        road.run(job)

    road.send(
        passage("FAST", "B", at("08:00:20"), 80.0),
        *run("RECENT", at("09:00", 4), *LEGAL_SPEEDS),
    )
    assert rows(road.run(job), "car_plate", "violation_type") == [("FAST", "average")]

    road.send(*run("RECENT", at("10:00", 4), *LEGAL_SPEEDS))
    road.run(job)
    state_keys = road.held("road_rule/violations")
    assert "RECENT" in state_keys and "FAST" not in state_keys


def test_passage_is_reported_unmatched_only_when_no_match_can_arrive(road):
    job = queries.stream_unmatched_passages
    entry_passage, exit_passage = run("LATE PARTNER", at("08:00"), 80.0, 80.0)
    road.send(
        entry_passage,
        *run("ALONE", at("08:00"), 80.0),
        *run("OTHER", at("07:00", 1), *LEGAL_SPEEDS),
    )
    assert rows(road.run(job)) == []

    road.send(
        {**exit_passage, "sent_at": at("08:01", 1)},
        *run("OTHER", at("09:00", 1), *LEGAL_SPEEDS),
    )
    assert rows(road.run(job)) == [("ALONE", 1, at("08:00"))]
    assert "ALONE" not in road.held("unmatched/unmatched")


def test_backfilled_passages_are_processed_only_with_resent_option(road, tmp_path):
    write_tables(Path(road.data), passages=run("FAST", at("08:00"), *SPEEDING_AT_A))
    publish_passage_messages(road.spark, road.data, broker=road.options["broker"])

    assert rows(road.run()) == []
    assert values(
        road.run(resent=True, progress=str(tmp_path / "again")), "car_plate"
    ) == ["FAST"]


def test_allowed_lateness_is_configurable_and_drop_counts_are_logged(road, caplog):
    caplog.set_level("INFO", "pacegate")
    late, *on_time = run("KEPT", at("08:00"), *SPEEDING_AT_A)
    pre_epoch_time = at("08:00").replace(year=1969)
    road.send(*on_time, *run("OTHER", at("14:00", 1), *LEGAL_SPEEDS))
    road.run(allowance_hours=48)
    road.send(
        {**late, "sent_at": at("14:00", 1)},
        passage("LATE", "A", at("08:00"), 80.0, sent_at=at("08:00", 2) + TICK),
        *[passage("EARLY", "A", at("08:00"), 80.0, sent_at=at("07:00"))] * 2,
        *[passage("ANCIENT", "A", pre_epoch_time, 80.0)] * 3,
        *[passage("TIMELESS", "A", None, 80.0, sent_at=at("08:00"))] * 4,
    )
    assert values(road.run(allowance_hours=48), "car_plate") == ["KEPT"]
    expected_counts = "1 kept, 2 early, 1 late, 4 without time, 3 before 1970"
    assert f"In all, camera_event_a: {expected_counts}" in caplog.messages


def test_published_backlog_is_processed_exactly_once_in_bounded_batches(
    road, monkeypatch, caplog
):
    caplog.set_level("INFO", "pacegate")
    monkeypatch.setattr(topics, "MESSAGES_PER_FILE", 2)
    plates = [f"PLATE {9 - day}" for day in range(8)]
    passages = [
        {**row, "sent_at": row["passed_at"] + (day % 2) * ONE_DAY, "batch_id": -day}
        for day, plate in enumerate(plates)
        for row in run(plate, at("08:00", day), *SPEEDING_AT_A)
    ]
    missing_sent_at = [
        {**row, "sent_at": None} for row in run("UNTIMED", at("09:00"), *SPEEDING_AT_A)
    ]
    write_tables(
        Path(road.data),
        passages=[*passages, *missing_sent_at, passage(None, "A", at("08:00"), 80.0)],
    )

    stored_rows = rows(road.run(publish_then_detect, batch_mb=0.001))
    assert sorted(row[1] for row in stored_rows) == sorted(plates)
    assert "Batch 4," in caplog.text and "behind the watermark" not in caplog.text
    assert "1 passages lack" in caplog.text
    assert "8 kept, 0 early, 0 late, 1 without time" in caplog.text
    (checkpoint_dir,) = Path(road.options["output"], "progress").iterdir()
    state_keys = road.held(f"{checkpoint_dir.name}/store")
    assert plates[-1] in state_keys and not any(
        plate in state_keys for plate in plates[:4]
    )

    assert rows(road.run(publish_then_detect)) == stored_rows
    assert road.spark.read.parquet(road.options["broker"]).count() == 27


def test_backlog_batch_size_scales_with_cores_unless_overridden(
    road, monkeypatch, caplog
):
    caplog.set_level("INFO", "pacegate")
    monkeypatch.setattr(topics, "MESSAGES_PER_FILE", 1)
    monkeypatch.setattr(topics, "BATCH_MB_PER_CORE", 1e-6)
    passages = [
        row for day in range(2) for row in run("FAST", at("08:00", day), *SPEEDING_AT_A)
    ]
    write_tables(Path(road.data), passages=passages)

    assert road.run(publish_then_detect).count() == 2
    assert (
        "Batch 0 has 3 rows" in caplog.messages
        and "Batch 1 has 3 rows" in caplog.messages
    )
    assert (
        topics.open_topics(road.spark, road.options["broker"], 5).batch_bytes == 5 << 20
    )


def test_running_job_compacts_violations_periodically(road, monkeypatch):
    monkeypatch.setattr(sinks, "BATCHES_PER_FOLD", 2)
    monkeypatch.setattr(ViolationStore, "fold", mock_fold := MagicMock())
    for day in range(3):
        road.send(*run("FAST", at("08:00", day), *SPEEDING_AT_A))
    assert road.run(batch_mb=0.001).count() == 3
    assert mock_fold.call_count == 2 and not list_data_files(
        road.options["output"], "violation_docs"
    )


def test_dropped_messages_are_stored_with_first_rejection_reason(
    road, tmp_path, caplog
):
    caplog.set_level("INFO", "pacegate")
    # These payloads are corrupted on purpose.
    payloads = [
        None,
        "{",
        "[{}]",
        "{} {}",
        "{'car_plate': 'P'}",
        " {}",
        '{"timestamp": 5}',
    ]
    road.send(
        passage("", "A", at("08:00"), None, sent_at=at("08:00", 1)),
        passage(None, "A", at("08:00"), 80.0),
        passage(None, "B", at("08:00"), 80.0, sent_at=at("07:59:59.5")),
        passage("P", "B", at("08:00"), 80.0, sent_at=at("08:00:01", 1)),
        messages=[
            (10 + i, "camera_event_c", "P", text, at("08:00"))
            for i, text in enumerate(payloads)
        ],
    )
    assert rows(
        road.run(queries.stream_dropped_messages), "msg_id", "reason", "delay_seconds"
    ) == [
        (1, "no_plate", 0.0),
        (2, "early", -0.5),
        (3, "late", 86401.0),
        *[(msg_id, "malformed", None) for msg_id in range(10, 15)],
        *[(msg_id, "no_time", None) for msg_id in (15, 16)],
    ]
    assert (
        "1 kept, 5 malformed, 2 no time, 1 early, 1 late, 1 no plate"
        in caplog.messages[-1]
    )
    road.options["output"] = str(tmp_path / "patient")
    assert "late" not in values(
        road.run(queries.stream_dropped_messages, allowance_hours=25), "reason"
    )


def test_instant_alert_needs_only_one_camera_and_is_deduplicated(road):
    for _ in range(2):
        road.send(passage("FAST", "A", at("08:00"), 120.0))
        alerts_df = road.run(queries.stream_instant_alerts)
        assert rows(alerts_df) == [("FAST", 1, at("08:00"), 120.0, 110, None, None)]


def test_traffic_windows_are_updated_while_open_then_evicted(road):
    def get_first_windows():
        windows_df = road.run(queries.stream_traffic_windows).filter("camera_id = 1")
        return rows(
            windows_df, "window_start", "n_passages", "n_speeding", "avg_speed"
        )[:2]

    road.send(*run("P", at("08:00"), *SPEEDING_AT_A))
    assert get_first_windows() == [
        (at("07:55"), 1, 1, 120.0),
        (at("08:00"), 1, 1, 120.0),
    ]

    road.send(
        *run("Q", at("08:05"), *LEGAL_SPEEDS),
        *run("R", at("08:00", 400), *LEGAL_SPEEDS),
    )
    updated_windows = [(at("07:55"), 1, 1, 120.0), (at("08:00"), 2, 1, 100.0)]
    assert get_first_windows() == updated_windows

    road.send(*run("S", at("09:00", 400), *LEGAL_SPEEDS))
    assert get_first_windows() == updated_windows
    state_keys = road.held("traffic/windows")
    assert "2025" in state_keys and "2024" not in state_keys


def test_archive_quarantines_rejected_messages_with_reason(road):
    # This payload is truncated on purpose.
    truncated = {
        "msg_id": 9,
        "topic": "camera_event_c",
        "payload": "{",
        "received_at": at("08:00"),
    }
    road.send(
        *[passage("KEPT", "A", at("08:00"), 80.0)] * 2,
        passage("EARLY", "B", at("08:00"), 80.0, sent_at=at("08:00") - TICK),
        passage("LATE", "B", at("08:00"), 80.0, sent_at=at("08:00") + ONE_DAY + TICK),
        messages=[truncated],
    )
    assert values(road.run(queries.stream_archive_passages), "car_plate") == ["KEPT"]

    output = road.options["output"]
    quarantine_df = road.spark.read.parquet(f"{output}/messages_set_aside.parquet")
    assert rows(quarantine_df, "msg_id", "reason") == [
        (2, "early"),
        (3, "late"),
        (9, "undecodable"),
    ]
    assert all(
        "passed_date=2024-01-31/" in file
        for file in list_data_files(output, "passage_archive")
    )


@pytest.mark.parametrize("every", [None, 1])
def test_failed_write_is_retried_and_exhausted_retries_lose_no_data(
    road, monkeypatch, every
):
    original_add = ViolationStore.add
    failures = [OSError("store is down")] * (sinks.WRITE_ATTEMPTS + 1)

    def flaky_add(store, violations):
        if failures:
            raise failures.pop()
        original_add(store, violations)

    monkeypatch.setattr(ViolationStore, "add", flaky_add)
    monkeypatch.setattr(sinks, "RETRY_PAUSE_SECONDS", 0)
    road.send(*run("FAST", at("08:00"), *SPEEDING_AT_A))

    with pytest.raises(StreamingQueryException, match="store is down"):
        road.run(every=every)
    assert len(failures) == 1 and not road.spark.streams.active
    assert values(road.run(), "car_plate") == ["FAST"]


def test_job_with_trigger_interval_consumes_new_messages_until_interrupted(
    road, monkeypatch
):
    original_add = ViolationStore.add
    pending_runs = [run("SECOND", at("09:00"), *SPEEDING_AT_A)]

    def add_then_send_or_interrupt(store, violations):
        original_add(store, violations)
        if pending_runs:
            road.send(*pending_runs.pop())
        else:
            os.kill(os.getpid(), signal.SIGUSR1)

    monkeypatch.setattr(ViolationStore, "add", add_then_send_or_interrupt)
    road.send(*run("FIRST", at("08:00"), *SPEEDING_AT_A))
    original_handler = signal.signal(signal.SIGUSR1, signal.default_int_handler)
    try:
        with pytest.raises(KeyboardInterrupt):
            road.run(every=0.5)
    finally:
        signal.signal(signal.SIGUSR1, original_handler)

    assert not road.spark.streams.active
    stored_df = road.spark.read.parquet(
        f"{road.options['output']}/violation_docs.parquet"
    )
    assert values(stored_df, "car_plate") == ["FIRST", "SECOND"]


@pytest.mark.parametrize(
    "options", [{"every": 5}, {"broker": "topics", "until": "2024-01-31"}]
)
def test_rejects_options_incompatible_with_source(spark, odd, options):
    with pytest.raises(ValueError, match="Only a job"):
        queries.stream_detect_violations(spark, odd, **options)
