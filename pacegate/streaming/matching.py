"""Apply a detection rule to a stream, one micro-batch at a time.

Stream-stream joins store every passage in the state of every join, row by row. Here Spark's state
store is used only for deduplication. Readings are buffered in Parquet files, and each micro-batch
is evaluated with batch joins, together with the buffered passages that are close to it in time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    struct,
    unix_micros,
    unix_millis,
)
from pyspark.sql.streaming import DataStreamWriter

from pacegate.detection.readings import get_identified_readings
from pacegate.functions.times import to_micros
from pacegate.operators.intervals import TimeBounds, interval_semi_join
from pacegate.storage import files
from pacegate.storage.tables import Table, cached, eager_shuffle_cleanup, read_parquet
from pacegate.streaming.sinks import BatchWriter, batch_sink, write_batch_part

# Each batch adds a partition to the buffer. Compact it once there are this many.
MAX_HELD_PARTS = 32

_HELD = "lane INT, car_plate STRING, camera_id BIGINT, passed_at TIMESTAMP, speed_reading DOUBLE"
_COMPLETION_MARKER = "_HELD"
_MERGED = -1


def _exclude_known_rows(df: DataFrame, known: DataFrame) -> DataFrame:
    """Return the rows of ``df`` not in ``known``. Comparing structs makes the anti join null-safe."""
    new_row, old_row = (
        struct(*[f"{alias}.{name}" for name in df.columns]) for alias in ("new", "old")
    )
    return df.alias("new").join(known.alias("old"), new_row == old_row, "left_anti")


@dataclass(frozen=True)
class StreamMatcher:
    """Applies a detection rule to watermarked passage streams (``lanes``).

    ``rule`` takes one DataFrame per stream. Each result must derive from passages of one plate
    at most ``reach`` apart, and additional passages must never invalidate it. Passages are buffered
    in ``folder`` until the slowest stream is past them by ``reach`` plus the watermark ``delay``.
    """

    lanes: Sequence[DataFrame]
    rule: Callable[..., DataFrame]
    reach: timedelta
    delay: timedelta
    folder: str

    def sink(self, writer: BatchWriter) -> DataStreamWriter:
        """Build a sink that passes each batch's new matches to ``writer``, which must be idempotent."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with eager_shuffle_cleanup(self.lanes[0].sparkSession):
                self._judge(batch, batch_id, writer)

        tagged_streams = (
            get_identified_readings(df).withColumn("lane", lit(i))
            for i, df in enumerate(self.lanes)
        )
        return batch_sink(
            reduce(DataFrame.union, tagged_streams).dropDuplicates(), process_batch
        )

    def _judge(self, batch: DataFrame, batch_id: int, writer: BatchWriter) -> None:
        if batch_id == 0:
            writer(self._found_in(self._hold(batch, 0, batch_id)), batch_id)
            return
        buffer_id, partition_paths = self._held_before(batch_id)
        buffered = read_parquet(self.lanes[0].sparkSession, _HELD, *partition_paths)
        latest = dict(
            buffered.groupBy("lane").agg(F.max(unix_micros("passed_at"))).collect()
        )
        if (
            retained := self._thinned(buffered, latest, len(partition_paths))
        ) is not None:
            buffer_id = 1 - buffer_id
            self._table(buffer_id).clear()
            write_batch_part(self._table(buffer_id), retained, _MERGED)
        incoming = self._hold(batch, buffer_id, batch_id)
        with cached(
            self._near(buffered, max(latest.values(), default=0), incoming)
        ) as candidates:
            matches = self._found_in(incoming.union(candidates))
            known = self._found_in(candidates)
            writer(_exclude_known_rows(matches, known), batch_id)

    def _found_in(self, passages: DataFrame) -> DataFrame:
        return self.rule(
            *(passages.filter(col("lane") == i) for i in range(len(self.lanes)))
        )

    def _table(self, buffer_id: int) -> Table:
        """Return one of two buffers. Compaction writes to the other, so a retry sees the same input."""
        return Table(
            self.lanes[0].sparkSession, f"{self.folder}/copy-{buffer_id}", _HELD
        )

    def _part(self, buffer_id: int, batch_id: int) -> str:
        return f"{self._table(buffer_id).path}/batch={batch_id}"

    def _hold(self, batch: DataFrame, buffer_id: int, batch_id: int) -> DataFrame:
        df = write_batch_part(self._table(buffer_id), batch, batch_id)
        files.create_marker_file(
            df.sparkSession, f"{self._part(buffer_id, batch_id)}/{_COMPLETION_MARKER}"
        )
        return df

    def _held_before(self, batch_id: int) -> tuple[int, list[str]]:
        """Return the buffer committed by the previous batch and its partition paths at that point."""
        for buffer_id in (0, 1):
            table = self._table(buffer_id)
            if files.exists(
                table.spark,
                f"{self._part(buffer_id, batch_id - 1)}/{_COMPLETION_MARKER}",
            ):
                names = files.list_names(table.spark, table.path, "batch=*")
                batch_ids = (int(name.partition("=")[2]) for name in names)
                return buffer_id, [
                    self._part(buffer_id, n) for n in batch_ids if n < batch_id
                ]
        raise ValueError(
            f"{self.folder} lacks the passages of batch {batch_id - 1}; start with new progress"
        )

    def _thinned(
        self, buffered: DataFrame, latest: dict[int, int], n_parts: int
    ) -> DataFrame | None:
        """Return the passages that can still match, or None if compaction is not due yet."""
        is_needed = lit(True)
        if len(latest) == len(self.lanes):
            cutoff_micros = min(latest.values()) - to_micros(self.delay + self.reach)
            # Spark rounds its watermark down to a millisecond.
            is_needed = unix_millis("passed_at") >= cutoff_micros // 1000 - 1
        n_needed, n_rows = buffered.agg(count_if(is_needed), count("*")).first()
        return (
            buffered.filter(is_needed)
            if 2 * n_needed < n_rows or n_parts >= MAX_HELD_PARTS
            else None
        )

    def _near(self, buffered: DataFrame, latest: int, incoming: DataFrame) -> DataFrame:
        """Return buffered passages within ``reach`` of a new one, pre-filtering both sides by time."""
        time = unix_micros("passed_at")
        max_gap = to_micros(self.reach)
        earliest = incoming.agg(F.min(time) - max_gap).first()[0]
        buffered = buffered.filter(time >= lit(earliest))
        incoming = incoming.filter(time <= latest + max_gap)
        bounds = TimeBounds(self.reach, self.reach, same_instant=True)
        return interval_semi_join(
            buffered, incoming, ["car_plate"], "passed_at", bounds
        )
