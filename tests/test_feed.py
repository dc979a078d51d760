"""Tests for publishing and consuming the violation store's change feed."""

import json

from pacegate.analytics.queries import stored_count_panel, stored_speed_panel
from pacegate.ingest.queries import decode_violation_feed
from pacegate.plans.statements import load_sql_statement
from pacegate.records.queries import publish_violation_feed
from pacegate.records.store import ViolationStore
from pacegate.sources import schemas
from pacegate.storage.tables import OutputFolder
from pacegate.streaming.queries import (
    stream_count_panel,
    stream_repeat_offenders,
    stream_speed_panel,
)
from tests.builders import (
    DAY,
    at,
    entry,
    build_feed_payload,
    frame,
    violations,
    write_tables,
)
from tests.results import assert_matches_sql, list_data_files, rows, values


def test_feed_round_trip_preserves_entries(spark, odd, output):
    publish_violation_feed(spark, odd, output=output)
    expected_sql = f"""
        SELECT * EXCLUDE (doc_id, entry_no)
        FROM ({load_sql_statement("stored_entries")})
        SEMI JOIN ({load_sql_statement("published_documents")}) USING (doc_id)
        WHERE timestamp_start IS NOT NULL
    """
    decoded_df = decode_violation_feed(spark, output).drop("msg_id", "seq")
    assert assert_matches_sql(decoded_df, odd, expected_sql) > 0


def test_payload_contains_full_document_as_extended_json(spark, tmp_path):
    entries = [
        entry("new", at("09:00:00.25"), float("nan")),
        None,
        entry("old", at("07:00")),
    ]
    documents = [
        (1, "P", DAY, entries),
        (2, "AT THE CURSOR", DAY, [entry("c", at("08:00"))]),
    ]
    data_dir = write_tables(tmp_path, violation_docs=documents)

    published_df = publish_violation_feed(spark, data_dir, cursor="2024-01-31T08:00:00")

    common = {"type": "instantaneous", "camera_id_start": 1}
    new_entry = {
        "violation_id": "new",
        "timestamp_start": {"$date": "2024-01-31T09:00:00.25Z"},
    }
    old_entry = {
        "violation_id": "old",
        "timestamp_start": {"$date": "2024-01-31T07:00:00Z"},
    }
    assert list(map(json.loads, values(published_df, "payload"))) == [
        {
            "_id": "1",
            "car_plate": "P",
            "date": {"$date": "2024-01-31T00:00:00Z"},
            "violations": [
                common | new_entry,
                common | old_entry | {"measured_speed": 130.0},
            ],
        }
    ]


def test_poll_publishes_and_relays_only_changed_documents(spark, tmp_path, output):
    store_dir = str(tmp_path / "store")
    broker = str(tmp_path / "broker")
    store = ViolationStore(OutputFolder(spark, store_dir))

    def update_and_poll(*entries):
        if entries:
            documents = [
                (1, "P", DAY, entries),
                (2, "Q", DAY, [entry("q", at("07:00"))]),
            ]
            store.replace_dates(frame(spark, schemas.VIOLATION_DOCS_SCHEMA, documents))
        published_df = publish_violation_feed(
            spark, store_dir, output=output, broker=broker
        )
        return rows(published_df, "send_order", "car_plate", "n_violations")

    first_entry = entry("p1", at("08:00"))
    second_entry = entry("p2", at("08:30"))
    assert update_and_poll(first_entry) == [(1, "Q", 1), (2, "P", 1)]
    assert update_and_poll() == [(1, "Q", 1), (2, "P", 1)]
    assert update_and_poll(first_entry, second_entry) == [
        (1, "Q", 1),
        (2, "P", 1),
        (3, "P", 2),
    ]

    assert values(spark.read.parquet(broker), "msg_id") == [1, 2, 3]
    hourly_df = stream_count_panel(spark, store_dir, broker=broker, minutes=60)
    assert rows(hourly_df, "minute_start", "n_violations") == [
        (at("07:00"), 1),
        (at("08:00"), 2),
    ]


def test_incremental_publish_does_not_scan_other_date_partitions(
    spark, tmp_path, output
):
    store_dir = str(tmp_path / "store")
    store = ViolationStore(OutputFolder(spark, store_dir))
    store.merge(
        violations(
            spark, ("OLD", at("08:00", -1)), ("P", at("08:00")), ("Q", at("09:00"))
        )
    )
    publish_violation_feed(spark, store_dir, output=output)
    # Corrupt the previous day's partition in the store and the outbox so that reading it fails.
    for file in tmp_path.glob("*/*.parquet/violation_date=2024-01-30/*.parquet"):
        file.write_bytes(b"not Parquet")

    def poll():
        feed_df = publish_violation_feed(spark, store_dir, output=output)
        return rows(
            feed_df.filter(f"violation_date = '{DAY}'"),
            "send_order",
            "car_plate",
            "n_violations",
        )

    store.add(violations(spark, ("P", at("10:00"))))
    assert poll() == [(2, "P", 1), (3, "Q", 1), (4, "P", 2)]
    store.fold()
    assert poll() == [(2, "P", 1), (3, "Q", 1), (4, "P", 2)]


def test_micro_batch_writes_counts_only_for_changed_plates(spark, tmp_path, output):
    entries = [entry(f"v{i}", at("08:00")) for i in range(7)]
    counts = [("P", 6), ("Q", 6), ("R", 1), ("P", 7), ("Q", 6)]
    messages = [
        (i, build_feed_payload(plate, entries[:n]), at("09:00", i))
        for i, (plate, n) in enumerate(counts)
    ]
    data_dir = write_tables(tmp_path, feed_messages=messages)

    stream_repeat_offenders(
        spark, data_dir, output=output, until="2024-02-03", batches=1
    )
    files_before = list_data_files(output, "offender_counts")
    offenders_df = stream_repeat_offenders(spark, data_dir, output=output, batches=1)

    assert rows(offenders_df.drop("flagged_at")) == [("P", 7, 0), ("Q", 6, 1)]
    assert files_before < list_data_files(output, "offender_counts")
    assert rows(spark.read.parquet(f"{output}/offender_counts.parquet/batch=1")) == [
        ("P", 7)
    ]


def test_batch_and_streaming_panels_deduplicate_consistently(spark, tmp_path):
    entries = [
        entry("a", at("08:00"), 120.0),
        entry("replayed", at("08:00"), 120.0),
        entry(None, at("08:01")),
    ]
    data_dir = write_tables(
        tmp_path,
        violation_docs=[(i, "P", DAY, entries * 2) for i in range(2)],
        feed_messages=[
            (i, build_feed_payload("P", entries * 2), at("09:00", i)) for i in range(2)
        ],
    )
    counts_df = stored_count_panel(spark, data_dir)
    speeds_df = stored_speed_panel(spark, data_dir)
    assert rows(counts_df, "minute_start", "n_violations") == [
        (at("08:00"), 2),
        (at("08:01"), 1),
    ]
    assert values(speeds_df, "measured_speed") == [120.0, 120.0, 130.0]
    assert rows(counts_df) == rows(stream_count_panel(spark, data_dir))
    assert rows(speeds_df) == rows(stream_speed_panel(spark, data_dir))


def test_plate_is_flagged_once_while_its_count_keeps_increasing(
    spark, tmp_path, output
):
    entries = [entry(f"v{i}", at("08:00")) for i in range(8)]
    messages = [
        (n, build_feed_payload("P", entries[:n]), at("09:00", n)) for n in (5, 7, 8)
    ]
    data_dir = write_tables(tmp_path, feed_messages=messages)

    assert (
        rows(
            stream_repeat_offenders(spark, data_dir, output=output, until="2024-02-06")
        )
        == []
    )
    offenders_df = stream_repeat_offenders(spark, data_dir, output=output)

    assert rows(offenders_df) == [("P", 8, 7, at("09:00", 7))]
    assert values(
        spark.read.parquet(f"{output}/offender_flags.parquet"), "car_plate"
    ) == ["P"]
