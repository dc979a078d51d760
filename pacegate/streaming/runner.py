"""Start streaming queries from their checkpoints and stop them cleanly."""

import time
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pacegate.session import is_local, is_single_jvm, overridden
from pacegate.streaming.progress import reported

# Use the RocksDB state store, so state size is bounded by disk rather than by the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# Every state change is written to the checkpoint's changelog and retained for many batches.
CHANGELOG_SETTINGS = {"spark.sql.streaming.stateStore.compression.codec": "zstd"}

# Spark's default checkpoint file manager guards against concurrent executors. A single process has
# none, and on a local disk that manager spawns several subprocesses for every file.
SINGLE_PROCESS_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_NO_DATA_BATCHES_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"
_POLL_SECONDS = 1

Delivery = Callable[[], None]


def _defaults_if_unset(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, object]:
    """Return a group of related defaults, or an empty dict if the session sets any of them."""
    return {} if any(spark.conf.get(key, None) for key in defaults) else dict(defaults)


def _build_streaming_settings(
    spark: SparkSession, waits_for_watermark: bool
) -> dict[str, object]:
    settings = _defaults_if_unset(spark, STATE_SETTINGS) | _defaults_if_unset(
        spark, CHANGELOG_SETTINGS
    )
    if is_single_jvm(spark):
        settings |= _defaults_if_unset(spark, SINGLE_PROCESS_SETTINGS)
    settings[_NO_DATA_BATCHES_KEY] = waits_for_watermark
    if is_local(spark):
        # Each partition commits its own state, so more than one per core does not help in local mode.
        cores = spark.sparkContext.defaultParallelism
        settings[_SHUFFLE_PARTITIONS_KEY] = min(
            int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), cores
        )
    return settings


def _process_deliveries(
    queries: list[StreamingQuery], deliveries: Sequence[Delivery]
) -> None:
    for deliver in deliveries:
        deliver()
        for query in queries:
            query.processAllAvailable()


def _follow(queries: list[StreamingQuery]) -> None:
    while all(query.isActive for query in queries):
        time.sleep(_POLL_SECONDS)
    for query in queries:
        if error := query.exception():
            raise error


def run_streams(
    spark: SparkSession,
    sinks: Mapping[str, DataStreamWriter],
    checkpoint_dir: str,
    *,
    deliveries: Sequence[Delivery] = (),
    every: float | None = None,
    waits_for_watermark: bool = False,
) -> None:
    """Run the named sinks, each from its own checkpoint under ``checkpoint_dir``.

    With ``every``, the queries run concurrently and indefinitely at that trigger interval in
    seconds. With ``deliveries``, they process the input added by each delivery in turn. Otherwise
    they run sequentially with an ``availableNow`` trigger. A failure or an interrupt stops all
    queries and is re-raised.

    ``waits_for_watermark`` runs a no-data micro-batch whenever the watermark advances, to emit
    results that depend on it. Without it, state is evicted in the next batch that has data.
    """
    with reported(spark) as queries:

        def start_query(name: str, **trigger: str | bool) -> StreamingQuery:
            writer = sinks[name].option(
                "checkpointLocation", f"{checkpoint_dir}/{name}"
            )
            with overridden(
                spark, _build_streaming_settings(spark, waits_for_watermark)
            ):
                queries.append(writer.trigger(**trigger).start())
            return queries[-1]

        if every is not None:
            _follow(
                [start_query(name, processingTime=f"{every} seconds") for name in sinks]
            )
        elif deliveries:
            _process_deliveries(
                [start_query(name, processingTime="0 seconds") for name in sinks],
                deliveries,
            )
        else:
            for name in sinks:
                start_query(name, availableNow=True).awaitTermination()
