"""Message topics backed by Kafka or a shared folder.

Messages are published as (msg_id, topic, msg_key, payload), where ``msg_id`` defines the order
within each key. On read, they also include their arrival time, ``received_at``.
"""

import math
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, now, shiftleft
from pyspark.sql.types import StructType

from pacegate.sources import schemas
from pacegate.storage import files
from pacegate.storage.tables import eager_shuffle_cleanup, read_parquet

KAFKA_SCHEME = "kafka://"

# Cap the micro-batch size per topic so the watermark advances and state is evicted while
# processing a backlog. Kafka limits by message count, derived from an approximate message size.
BATCH_MB = 1024
MESSAGE_BYTES = 200

# Small clusters default to smaller batches because the whole batch must fit in state.
BATCH_MB_PER_CORE = 24

MESSAGES_PER_FILE = 1_000_000

_BOOTSTRAP_SERVERS_KEY = "kafka.bootstrap.servers"

# Number of low bits in a message ID that hold the Kafka partition. The high bits hold the offset.
_PARTITION_BITS = 16


def read_folder_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    pattern: str = "",
    **options: int,
) -> DataFrame:
    """Stream Parquet files from a folder, or from its subfolders that match ``pattern``.

    The stream starts with any existing files.
    """
    files.make_folder(spark, folder)
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(f"{folder}/{pattern}")


def _file_sort_key(name: str) -> tuple[int, int, str]:
    """Return a key that sorts the part files of one write by task number, then file number."""
    return int(name.split("-")[1]), len(name), name


@dataclass(frozen=True)
class FolderTopics:
    """File-backed topics, with one folder of Parquet files per topic."""

    spark: SparkSession
    path: str
    batch_bytes: int = BATCH_MB << 20

    def stream(self, topic: str) -> DataFrame:
        """Follow one topic from the start, oldest file first."""
        folder = f"{self.path}/name={topic}"
        return read_folder_stream(
            self.spark,
            folder,
            schemas.MESSAGES_SCHEMA,
            maxBytesPerTrigger=self.batch_bytes,
        )

    def read(self, *topics: str) -> DataFrame:
        """Read all messages currently in the given topics as a batch."""
        df = read_parquet(
            self.spark, schemas.MESSAGES_SCHEMA, self.path, recursiveFileLookup="true"
        )
        return df.filter(col("topic").isin(*topics))

    def publish(self, messages: DataFrame) -> None:
        """Append messages in ID order, both within and across files.

        Tasks can finish in any order, so files are written to a hidden staging folder and then
        moved into place one at a time. This way a rate-limited reader never sees messages out
        of order.
        """
        timestamped_df = messages.withColumns(
            {"received_at": now(), "name": col("topic")}
        )
        writer = timestamped_df.orderBy(
            "name", "msg_id", "msg_key", "payload"
        ).write.partitionBy("name")
        with files.temporary_folder(self.spark, f"{self.path}/_unseen") as staging_path:
            with eager_shuffle_cleanup(self.spark):
                writer.option("maxRecordsPerFile", MESSAGES_PER_FILE).mode(
                    "append"
                ).parquet(staging_path)
            for topic in files.list_names(self.spark, staging_path, "name=*"):
                self._let_in(f"{staging_path}/{topic}", f"{self.path}/{topic}")

    def _let_in(self, source: str, target: str) -> None:
        mtime_ms = 0
        for name in sorted(
            files.list_names(self.spark, source, "part-*"), key=_file_sort_key
        ):
            mtime_ms = max(mtime_ms + 1, time.time_ns() // 1_000_000)
            files.set_modification_time(self.spark, f"{source}/{name}", mtime_ms)
            files.move(self.spark, f"{source}/{name}", f"{target}/{name}")


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka-backed topics. Requires Spark's Kafka connector on the classpath."""

    spark: SparkSession
    servers: str
    batch_bytes: int = BATCH_MB << 20

    def stream(self, topic: str) -> DataFrame:
        """Follow one topic from the start."""
        reader = self.spark.readStream.format("kafka").option(
            _BOOTSTRAP_SERVERS_KEY, self.servers
        )
        reader = reader.option(
            "maxOffsetsPerTrigger", self.batch_bytes // MESSAGE_BYTES + 1
        )
        return from_kafka(
            reader.options(subscribe=topic, startingOffsets="earliest").load()
        )

    def read(self, *topics: str) -> DataFrame:
        """Read all messages currently in the given topics as a batch."""
        reader = self.spark.read.format("kafka").option(
            _BOOTSTRAP_SERVERS_KEY, self.servers
        )
        return from_kafka(reader.option("subscribe", ",".join(topics)).load())

    def publish(self, messages: DataFrame) -> None:
        """Publish messages with at-least-once delivery."""
        to_kafka(messages).write.format("kafka").option(
            _BOOTSTRAP_SERVERS_KEY, self.servers
        ).save()


Topics = FolderTopics | KafkaTopics


def recommended_batch_mb(spark: SparkSession) -> float:
    """Return the recommended micro-batch size per topic in MB, based on the session's cores."""
    return min(BATCH_MB, BATCH_MB_PER_CORE * spark.sparkContext.defaultParallelism)


def open_topics(spark: SparkSession, broker: str, batch_mb: float = BATCH_MB) -> Topics:
    """Open Kafka topics for ``kafka://host:port``; treat any other ``broker`` as a folder path."""
    batch_bytes = math.ceil(batch_mb * 2**20)
    if broker.startswith(KAFKA_SCHEME):
        return KafkaTopics(spark, broker.removeprefix(KAFKA_SCHEME), batch_bytes)
    return FolderTopics(spark, broker, batch_bytes)


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema."""
    return records.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("msg_id"),
        "topic",
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("payload"),
        col("timestamp").alias("received_at"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, partitioned by topic and key and sorted by ID.

    Spark's Kafka sink only preserves order within a single task.
    """
    return (
        messages.repartition("topic", "msg_key")
        .sortWithinPartitions("msg_id")
        .select("topic", col("msg_key").alias("key"), col("payload").alias("value"))
    )
