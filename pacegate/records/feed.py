"""The change feed that publishes new and updated documents to the live panels."""

import logging
from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    current_timestamp,
    lit,
    max_by,
    sha2,
)
from pyspark.sql.streaming import DataStreamWriter

from pacegate.operators.joins import broadcast_if_small
from pacegate.operators.ordered import with_row_numbers
from pacegate.records.documents import StoredDocuments
from pacegate.records.entries import RECORD_KEY, entry_count
from pacegate.sources import feed_messages
from pacegate.sources.topics import Topics, read_folder_stream
from pacegate.storage.tables import OutputFolder
from pacegate.streaming.sinks import CrossBatchState, batch_sink

log = logging.getLogger(__name__)

OUTBOX_SCHEMA = (
    "doc_id BIGINT, car_plate STRING, violation_date DATE, n_violations BIGINT, "
    "first_start TIMESTAMP, last_start TIMESTAMP, msg_id BIGINT, payload STRING, "
    "digest STRING, received_at TIMESTAMP"
)

_DOCUMENT_KEY = ["doc_id", *RECORD_KEY]


def build_messages_since(documents: DataFrame, cursor: datetime) -> DataFrame:
    """Build a message for each document that has a violation starting after ``cursor``."""
    last_start = array_max("violations.timestamp_start")
    return documents.filter(last_start > cursor).select(
        *_DOCUMENT_KEY,
        entry_count().alias("n_violations"),
        array_min("violations.timestamp_start").alias("first_start"),
        last_start.alias("last_start"),
        feed_messages.payload().alias("payload"),
    )


def _get_max_message_id(messages: DataFrame) -> int:
    return messages.agg(F.max("msg_id")).first()[0] or 0


class FeedOutbox:
    """An output folder's ``feed_messages`` table, which stores every published message.

    A message is appended only if it differs from the latest one for its document. Publishing is
    therefore idempotent when a batch is replayed or a file is rewritten to update other documents.
    """

    def __init__(self, output: OutputFolder) -> None:
        self.table = output.table("feed_messages", OUTBOX_SCHEMA, "violation_date")

    def add(self, messages: DataFrame, dates: Collection[date], last_id: int) -> int:
        """Append new or changed messages for the given dates and return the last id used.

        Only those outbox partitions are read. They also contain any ids used by a failed attempt.
        """
        published = self.table.read(dates)
        last_id = max(last_id, _get_max_message_id(published))
        latest_digests = published.groupBy(*_DOCUMENT_KEY).agg(
            max_by("digest", "msg_id").alias("digest")
        )
        changed = messages.withColumn("digest", sha2("payload", 256)).join(
            latest_digests, [*_DOCUMENT_KEY, "digest"], "left_anti"
        )
        numbered = with_row_numbers(changed, ["first_start", "doc_id"], "place")
        if n_messages := numbered.count():
            metadata_columns = {
                "msg_id": col("place") + last_id,
                "received_at": current_timestamp(),
            }
            self.table.append(numbered.withColumns(metadata_columns))
        log.info("Published %d documents", n_messages)
        return last_id + n_messages

    def sink(
        self, store: StoredDocuments, cursor: datetime, state_folder: OutputFolder
    ) -> DataStreamWriter:
        """Stream a store's changes and publish the current version of each affected record."""
        last_id_state = CrossBatchState(state_folder.table("last_id", "msg_id BIGINT"))

        def publish_batch(changes: DataFrame, batch_id: int) -> None:
            dates = self.table.rows_per_date(changes)
            changed_keys = broadcast_if_small(changes.distinct())
            records = store.documents(dates).join(changed_keys, RECORD_KEY, "left_semi")
            last_id = _get_max_message_id(
                last_id_state.before(batch_id) if batch_id else self.table.read()
            )
            last_id = self.add(build_messages_since(records, cursor), dates, last_id)
            last_id_state.save(
                store.spark.range(last_id, last_id + 1, 1, 1).toDF("msg_id"), batch_id
            )

        return batch_sink(store.changes(cursor), publish_batch)

    def relay(self, topics: Topics) -> DataStreamWriter:
        """Forward outbox messages to the feed topic with at-least-once delivery."""
        messages = read_folder_stream(
            self.table.spark, self.table.path, OUTBOX_SCHEMA
        ).select(
            "msg_id",
            lit(feed_messages.TOPIC).alias("topic"),
            col("car_plate").alias("msg_key"),
            "payload",
        )
        return batch_sink(messages, lambda batch, _: topics.publish(batch))
