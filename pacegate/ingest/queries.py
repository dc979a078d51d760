"""Ingestion and data quality jobs."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from pacegate.ingest import camera_files, history, quality
from pacegate.records.entries import FACT_COLUMNS, RECORD_KEY
from pacegate.sources import camera_messages, feed_messages
from pacegate.sources.dataset import Dataset
from pacegate.sources.topics import open_topics
from pacegate.storage.tables import OutputFolder

log = logging.getLogger(__name__)


def load_camera_files(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load the cameras' CSV exports into one passage table, regardless of column order.

    Overwrites ``passages`` in the output folder. Lines that do not match their header, or lack a
    valid batch or timestamp, are written to ``rejected_lines``.
    """
    lines = Dataset(spark, data_dir).camera_file_lines
    return camera_files.store_passages(lines, OutputFolder(spark, output)).drop(
        "producer_id"
    )


def load_historic_violations(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Overwrite the violation store with typed, deduplicated historic violations.

    Every row is an average-speed violation, stored under its start date with a new id. Rows with
    an unparseable field, no plate or no start time are written to ``rejected_history``.
    """
    raw_violations = Dataset(spark, data_dir).historic_violations
    return (
        history.import_history(raw_violations, OutputFolder(spark, output))
        .violations()
        .drop("speed_limit")
    )


def publish_passage_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    broker: str | None = None,
) -> DataFrame:
    """Publish passages as JSON messages keyed by plate, to one topic per feed.

    Without a ``broker``, topics are folders under ``output``. Rejected passages are also saved
    under ``output``. Returns the decoded contents of the topics after publishing.
    Every run sends all passages, so a retry produces duplicates, which detection deduplicates.
    """
    passages = Dataset(spark, data_dir).passages
    folder = OutputFolder(spark, output)
    topics = open_topics(spark, broker or f"{folder.path}/topics")
    topics.publish(camera_messages.encode(passages))
    rejected = folder.save(
        "unsent_passages", camera_messages.get_rejected_passages(passages)
    )
    log.info(
        "%d passages lack a plate, a time or a known feed and were not sent",
        rejected.count(),
    )
    published = camera_messages.decode(topics.read(*camera_messages.TOPICS.values()))
    return published.drop("msg_id", "received_at", "producer_id", "sent_at")


def decode_camera_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every camera message; malformed messages or fields yield nulls instead of errors."""
    decoded = camera_messages.decode(Dataset(spark, data_dir).camera_messages)
    return decoded.drop("msg_key", "payload", "received_at")


def decode_violation_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the violation feed into one typed row per entry, in time order within each message.

    Redelivered entries are not deduplicated. Entries without a parseable start time are skipped.
    """
    decoded = feed_messages.decode(Dataset(spark, data_dir).feed_messages)
    return decoded.select("msg_id", "seq", *RECORD_KEY, "violation_id", *FACT_COLUMNS)


def audit_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid and duplicate passages per feed and camera.

    A passage is clean if it has a plate, a timestamp and a finite, non-negative speed.
    """
    dataset = Dataset(spark, data_dir)
    return quality.audit_passage_quality(dataset.passages, dataset.cameras)


def feed_lateness_report(
    spark: SparkSession, data_dir: str, *, allowance_hours: float = 24
) -> DataFrame:
    """Report delivery delays and out-of-order arrivals for each feed.

    Delays are in seconds from event time to send time. Counts beyond the allowed lateness show
    how much data the streaming jobs drop, and whether the threshold should be raised.
    """
    return quality.summarise_lateness(
        Dataset(spark, data_dir).passages, timedelta(hours=allowance_hours)
    )
