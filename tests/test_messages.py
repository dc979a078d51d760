"""Tests for camera and feed messages. Payloads are synthetic, and many are corrupted on purpose."""

import json
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq

from pacegate.ingest.queries import publish_passage_messages
from pacegate.sources import camera_messages, feed_messages, schemas, topics
from tests.builders import DAY, at, entry, build_feed_payload, frame
from tests.results import rows, sql_rows

VALID_PAYLOAD = '{"car_plate": "P", "camera_id": 7, "timestamp": "2024-01-31T08:00:00", "speed_reading": 9}'
DECODED_ROW = ("P", 7, at("08:00"), 9.0)
NULL_ROW = (None,) * 4


def decode_payloads(spark, *payloads):
    messages_df = frame(spark, "msg_id INT, payload STRING", list(enumerate(payloads)))
    columns = ["msg_id", "car_plate", "camera_id", "passed_at", "speed_reading"]
    return [row[1:] for row in rows(camera_messages.decode(messages_df), *columns)]


def feed_entries(spark, *payloads):
    messages = [
        (msg_id, payload, at("12:00")) for msg_id, payload in enumerate(payloads)
    ]
    return feed_messages.decode(frame(spark, schemas.FEED_MESSAGES_SCHEMA, messages))


def test_payload_other_than_single_json_object_decodes_to_nulls(spark):
    malformed = [
        None,
        "",
        "null",
        "7",
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD + "}",
        VALID_PAYLOAD + VALID_PAYLOAD,
        f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
    ]
    malformed += [
        f"[{VALID_PAYLOAD}]",
        VALID_PAYLOAD.replace('"', "'"),
        VALID_PAYLOAD.replace("}", ",}"),
        VALID_PAYLOAD + ",0]",
    ]
    assert decode_payloads(spark, *malformed) == [NULL_ROW] * len(malformed)


def test_decode_ignores_whitespace_and_unknown_fields(spark):
    extended_payload = VALID_PAYLOAD.replace(
        "{", '{"extra": {"camera_id": [1]}, "CAMERA_ID": 2, '
    )
    assert decode_payloads(spark, f" \n{VALID_PAYLOAD}\t", extended_payload) == [
        DECODED_ROW,
        DECODED_ROW,
    ]


def test_invalid_field_does_not_affect_other_fields(spark):
    camera_ids = ['"7"', "7.0", "true", "[7]", '{"id": [7]}', "null", str(2**63)]
    payloads = [
        VALID_PAYLOAD.replace(": 7", f": {camera_id}") for camera_id in camera_ids
    ]
    assert decode_payloads(spark, *payloads) == [("P", None, at("08:00"), 9.0)] * len(
        camera_ids
    )

    speeds = ['"9"', '"NaN"', '"Infinity"', "1e999", "[9]", '""']
    payloads = [VALID_PAYLOAD.replace(": 9", f": {speed}") for speed in speeds]
    assert decode_payloads(spark, *payloads) == [("P", 7, at("08:00"), None)] * len(
        speeds
    )


def test_feed_entries_are_numbered_by_timestamp_then_array_position(spark):
    violations = [
        entry("c", at("09:00")),
        None,
        entry("b", at("08:00")),
        entry("a", at("08:00")),
    ]
    entries_df = feed_entries(spark, build_feed_payload("P", violations))
    assert rows(entries_df, "seq", "violation_id") == [(1, "b"), (2, "a"), (3, "c")]


def test_invalid_feed_entry_or_field_does_not_affect_others(spark):
    document = json.loads(
        build_feed_payload(
            "P",
            [
                entry("no time", None),
                entry("bare time", "2024-01-31T08:00:00Z"),
                entry(
                    "text camera",
                    at("08:00"),
                    camera_id_start="007",
                    timestamp_end="soon",
                ),
                entry("odd fields", at("08:01"), {"kmh": [1]}, camera_id_start=[1]),
                entry(
                    "odd time",
                    at("08:02"),
                    camera_id_start=-1,
                    timestamp_end=[{"$date": 1}],
                ),
            ],
        )
    )
    document["violations"][1:1] = [7, "text", [1]]
    invalid_date_doc = {**document, "date": ["2024-01-31"]}
    entries_df = feed_entries(
        spark, json.dumps(document), json.dumps(invalid_date_doc), '{"violations": 7}'
    )

    columns = [
        "msg_id",
        "violation_date",
        "violation_id",
        "camera_id_start",
        "measured_speed",
    ]
    assert rows(entries_df, *columns) == [
        (msg_id, day, *fields)
        for msg_id, day in enumerate([DAY, None])
        for fields in [
            ("odd fields", None, None),
            ("odd time", -1, 130),
            ("text camera", 7, 130),
        ]
    ]


def test_mismatched_json_types_are_not_coerced_to_entries_or_strings(spark):
    document = json.loads(
        build_feed_payload({"a": 1}, [entry([1], at("08:00"), violation_type={"b": 2})])
    )
    (violation,) = document["violations"]
    document["violations"] += [
        json.dumps(violation),
        violation | {"violation_id": '{"a":1}'},
    ]
    # The first entry has a duplicate key on purpose.
    duplicate_key_payload = build_feed_payload(
        "P", [{"x": 1}, entry("v", at("08:00"))]
    ).replace('"x": 1', '"x": 1, "x": 2')
    entries_df = feed_entries(spark, json.dumps(document), duplicate_key_payload)
    assert rows(
        entries_df, "msg_id", "car_plate", "violation_id", "violation_type"
    ) == [
        (0, None, None, None),
        (0, None, '{"a":1}', None),
        (1, "P", "v", "instantaneous"),
    ]


def test_publish_preserves_batch_order_and_stores_unsent_passages(
    spark, odd, output, as_if_large, caplog
):
    caplog.set_level("INFO", "pacegate")
    result = publish_passage_messages(spark, odd, output=output)

    published = []
    for topic in camera_messages.TOPICS.values():
        files = sorted(Path(output, "topics", f"name={topic}").glob("*.parquet"))
        messages = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        published += [(topic, row["msg_key"], row["payload"]) for row in messages]
        sorted_messages = sorted(messages, key=lambda row: row["msg_key"])
        for plate, plate_messages in groupby(
            sorted_messages, lambda row: row["msg_key"]
        ):
            events = [json.loads(row["payload"]) for row in plate_messages]
            assert events == sorted(events, key=lambda event: event["batch_id"])
            assert {event["car_plate"] for event in events} == {plate}

    assert rows(result, "topic", "msg_key", "payload") == sorted(published)
    n_unsent = spark.read.parquet(f"{output}/unsent_passages.parquet").count()
    assert sql_rows(odd, "SELECT count(*) FROM passages") == [
        (len(published) + n_unsent,)
    ]
    assert f"{n_unsent} passages lack" in caplog.text


def test_broker_address_selects_kafka_or_folder_backend(spark):
    assert topics.open_topics(spark, "kafka://a:1,b:2") == topics.KafkaTopics(
        spark, "a:1,b:2"
    )
    assert topics.open_topics(spark, "/topics") == topics.FolderTopics(spark, "/topics")


def test_from_kafka_assigns_unique_message_ids_in_offset_order(spark):
    schema = "topic STRING, partition INT, offset BIGINT, key BINARY, value BINARY, timestamp TIMESTAMP"
    partition_offsets = [(0, 0), (1, 0), (0, 1)]
    records = [
        ("t", *position, "Ü".encode(), str(position).encode(), at("08:00"))
        for position in partition_offsets
    ]
    messages = rows(topics.from_kafka(frame(spark, schema, records)))
    assert [row[1:] for row in messages] == [
        ("t", "Ü", str(position), at("08:00")) for position in partition_offsets
    ]
    assert len({row[0] for row in messages}) == len(partition_offsets)


def test_to_kafka_orders_messages_within_each_key(spark):
    messages = [(msg_id, "t", "P", str(msg_id)) for msg_id in (3, 1, 2)]
    schema = "msg_id BIGINT, topic STRING, msg_key STRING, payload STRING"
    records = topics.to_kafka(frame(spark, schema, messages)).collect()
    assert [(row.topic, row.key, row.value) for row in records] == [
        ("t", "P", n) for n in "123"
    ]
