"""Serialize and deserialize camera passage events as JSON messages, with one topic per feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    struct,
    to_json,
    unix_micros,
    when,
)

from pacegate.functions.parsing import message_time, evaluate_once
from pacegate.functions.speeds import finite
from pacegate.functions.times import iso_text
from pacegate.sources.json_objects import parse_json_object, valid_json_or_null

# Topic for each feed, in the order in which a vehicle passes the feeds' cameras.
TOPICS = {"A": "camera_event_a", "B": "camera_event_b", "C": "camera_event_c"}

# Message payload schema. Timestamps are read as strings and validated afterwards.
EVENT_SCHEMA = (
    "event_id STRING, batch_id BIGINT, car_plate STRING, camera_id BIGINT, timestamp STRING, "
    "speed_reading DOUBLE, producer_id STRING, sent_at STRING"
)


def decode(messages: DataFrame) -> DataFrame:
    """Add typed columns parsed from the JSON ``payload``. Supports batch and streaming input."""
    parsed = messages.select(
        "*", parse_json_object(valid_json_or_null(col("payload")), EVENT_SCHEMA)
    )
    typed_columns = {
        "timestamp": col("time"),
        "speed_reading": finite("speed_reading"),
        "sent_at": message_time(col("sent_at")),
    }
    with_event_time = parsed.select(
        "*", evaluate_once(time=message_time(col("timestamp")))
    )
    return (
        with_event_time.withColumns(typed_columns)
        .drop("time")
        .withColumnRenamed("timestamp", "passed_at")
    )


def _rejection_reason() -> Column:
    """Return the reason a passage cannot be published, or null if it is valid."""
    return (
        when(col("car_plate").isNull(), "no plate")
        .when(col("passed_at").isNull(), "no time")
        .when(~coalesce(col("producer_id").isin(*TOPICS), lit(False)), "unknown feed")
    )


def get_rejected_passages(passages: DataFrame) -> DataFrame:
    """Return passages that fail validation, with a rejection ``reason``."""
    return passages.withColumn("reason", _rejection_reason()).dropna(subset="reason")


def get_valid_passages(passages: DataFrame) -> DataFrame:
    """Return passages that have a plate, a timestamp and a known feed."""
    return passages.filter(_rejection_reason().isNull())


def encode(passages: DataFrame, as_first_sent: bool = False) -> DataFrame:
    """Serialize valid passages as messages keyed by plate, using ``batch_id`` as ``msg_id``.

    If ``as_first_sent`` is set, ``sent_at`` is added to the payload and used for ``msg_id`` instead.
    """
    topic_by_feed = create_map(
        *[lit(value) for pair in TOPICS.items() for value in pair]
    )
    msg_id = col("batch_id")
    event = struct(
        "event_id",
        "batch_id",
        "car_plate",
        "camera_id",
        iso_text("passed_at").alias("timestamp"),
        finite("speed_reading").alias("speed_reading"),
    )
    if as_first_sent:
        msg_id = unix_micros("sent_at")
        event = event.withField("sent_at", iso_text("sent_at"))
    return get_valid_passages(passages).select(
        msg_id.alias("msg_id"),
        topic_by_feed[col("producer_id")].alias("topic"),
        col("car_plate").alias("msg_key"),
        to_json(event).alias("payload"),
    )
