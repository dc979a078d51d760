"""Idempotent sinks that produce the same tables when Spark replays a batch after a failure."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from pacegate.records.entries import with_violation_id
from pacegate.records.store import ViolationStore
from pacegate.session import overridden
from pacegate.storage.tables import Table, cached, empty_dataframe

log = logging.getLogger(__name__)

WRITE_ATTEMPTS = 3
RETRY_PAUSE_SECONDS = 1.0
MAX_ECHO_ROWS = 1000

# A running job compacts the violation store after this many batches, so that readers
# never have more than that many small files to merge.
BATCHES_PER_FOLD = 500

# Spark disables adaptive query execution (AQE) for stateful queries. Writing a micro-batch is a
# regular batch job, which needs AQE to split large date partitions and skewed joins.
_AQE_SETTINGS = {"spark.sql.adaptive.enabled": "true"}

BatchWriter = Callable[[DataFrame, int], object]


def batch_sink(
    rows: DataFrame, batch_writer: BatchWriter, mode: str = "append"
) -> DataStreamWriter:
    """Cache each micro-batch and pass it to ``batch_writer``, which must be idempotent.

    Failed writes are retried. If all attempts fail, the query stops without committing the
    batch, which is replayed first after a restart.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with overridden(batch_df.sparkSession, _AQE_SETTINGS), cached(batch_df):
            # Every partition must be fully evaluated for Spark to commit its state store.
            log.info("Batch %d has %d rows", batch_id, batch_df.count())
            for attempt in range(1, WRITE_ATTEMPTS):
                try:
                    return batch_writer(batch_df, batch_id)
                except (PySparkException, Py4JJavaError, OSError):
                    log.warning(
                        "Writing batch %d failed; trying again", batch_id, exc_info=True
                    )
                    time.sleep(RETRY_PAUSE_SECONDS * attempt)
            return batch_writer(batch_df, batch_id)

    return rows.writeStream.outputMode(mode).foreachBatch(write_batch)


def append_sink(rows: DataFrame, table: Table) -> DataStreamWriter:
    """Append to a table using Spark's file sink, whose metadata log ensures exactly-once output."""
    writer = (
        rows.select(*table.columns)
        .writeStream.format("parquet")
        .option("path", table.path)
    )
    return writer.partitionBy(table.date_column) if table.date_column else writer


def upsert_sink(rows: DataFrame, table: Table, keys: list[str]) -> DataStreamWriter:
    """Upsert the updated rows of a streaming aggregation into a date-partitioned table."""
    return batch_sink(rows, lambda batch_df, _: table.upsert(batch_df, keys), "update")


def store_writer(store: ViolationStore, echo_rows: int = 0) -> BatchWriter:
    """Return a writer that stores each batch's violations and prints up to ``echo_rows`` rows."""

    def write_violations(batch_df: DataFrame, batch_id: int) -> None:
        violations_df = with_violation_id(batch_df.distinct())
        if echo_rows:
            violations_df.show(echo_rows, truncate=False)
        store.add(violations_df)
        if (batch_id + 1) % BATCHES_PER_FOLD == 0:
            store.fold()

    store.start_empty()
    return write_violations


def write_batch_part(table: Table, rows: DataFrame, batch_id: int) -> DataFrame:
    """Write a batch to its own partition, overwriting any earlier attempt, and read it back."""
    partition = replace(table, path=f"{table.path}/batch={batch_id}")
    partition.overwrite(rows)
    return partition.read()


@dataclass(frozen=True)
class CrossBatchState:
    """State persisted from one micro-batch to the next.

    Batches alternate between two copies, so a replayed batch still reads its original input state.
    """

    table: Table

    def _copy(self, batch_id: int) -> Table:
        return replace(self.table, path=f"{self.table.path}/copy-{batch_id % 2}")

    def before(self, batch_id: int) -> DataFrame:
        """Return the state saved by the previous batch, or no rows for the first batch."""
        if batch_id == 0:
            return empty_dataframe(self.table.spark, self.table.schema)
        return self._copy(batch_id - 1).read()

    def save(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Save ``rows`` as the state for the next batch and read them back."""
        self._copy(batch_id).overwrite(rows)
        return self._copy(batch_id).read()
