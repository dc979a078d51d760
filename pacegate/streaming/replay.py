"""Replay an archived table as a stream, in arrival order.

Archive files may be in any order, so streaming them directly would drop rows behind the
watermark. Instead, rows are partitioned into consecutive spans of arrival time in one pass, and
the spans are moved one at a time into the job's source folder. That folder also tracks
how much of the archive has been replayed.
"""

import math
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
    when,
)

from pacegate.sources.topics import read_folder_stream
from pacegate.storage import files
from pacegate.storage.tables import eager_shuffle_cleanup
from pacegate.streaming.runner import Delivery

# The watermark advances and state is evicted only between deliveries. Until then, state holds
# the whole delivery, and the cost per row grows with the number of rows per core.
ROWS_PER_DELIVERY = 200_000_000
ROWS_PER_CORE = 1_000_000

# Each task may write to every span. Above this many spans, rebalance by span before writing.
MAX_SPANS_PER_TASK = 8

# Messages compress well but are slow to decode, so even a small span is split across tasks.
MIN_FILES_PER_SPAN = 8
MIN_ROWS_PER_FILE = 4000

_SPAN = "arrived_by"
_LANE = "lane"
_SAMPLES_PER_SPAN = 100


def _span_upper_bound(arrival: Column, bounds: list[int]) -> Column:
    """Binary-search the ascending ``bounds`` for the first one at or after ``arrival``."""
    if len(bounds) == 1:
        return lit(bounds[0]).cast("long")
    lower_half = bounds[: len(bounds) // 2]
    upper_half = bounds[len(bounds) // 2 :]
    return when(
        arrival <= lower_half[-1], _span_upper_bound(arrival, lower_half)
    ).otherwise(_span_upper_bound(arrival, upper_half))


@dataclass(frozen=True)
class Replay:
    """Replays archived ``rows`` by their ``arrival`` column, using ``folder`` as a working directory.

    If ``lanes`` names a column, each of its values can be read as a separate stream.
    """

    rows: DataFrame
    arrival: str
    folder: str
    lanes: str | None = None

    @property
    def _staged(self) -> str:
        return f"{self.folder}/staged"

    @property
    def _inbox(self) -> str:
        return f"{self.folder}/inbox"

    def stream(self, lane: str | None = None) -> DataFrame:
        """Read the delivered rows as a stream, optionally limited to one ``lane`` partition."""
        pattern = "" if lane is None else f"{_SPAN}=*/{_LANE}={lane}"
        return read_folder_stream(
            self.rows.sparkSession, self._inbox, self.rows.schema, pattern
        )

    def deliveries(
        self, at_least: int, until: datetime | None = None
    ) -> list[Delivery]:
        """Stage undelivered rows that arrived before ``until``, if set, and return a callback per span.

        Rows are split into ``at_least`` spans of roughly equal size, or more for large inputs.
        """
        spark = self.rows.sparkSession
        arrival = col(self.arrival)
        pending = self.rows.filter(
            arrival.isNotNull() if until is None else arrival < until
        )
        if delivered_bounds := self._spans(self._inbox):
            pending = pending.filter(
                arrival > timestamp_micros(lit(delivered_bounds[-1]))
            )
        partition_names = [
            f"{_SPAN}={bound}" for bound in self._stage(pending, at_least)
        ]
        return [
            partial(
                files.move, spark, f"{self._staged}/{name}", f"{self._inbox}/{name}"
            )
            for name in partition_names
        ]

    def _spans(self, folder: str) -> list[int]:
        """Return the sorted, inclusive upper bounds of a folder's spans in epoch microseconds."""
        partition_names = files.list_names(self.rows.sparkSession, folder, f"{_SPAN}=*")
        return sorted(int(name.partition("=")[2]) for name in partition_names)

    def _stage(self, df: DataFrame, at_least: int) -> list[int]:
        arrival = unix_micros(self.arrival)
        n_rows = df.count()
        if not n_rows:
            return []
        cores = df.sparkSession.sparkContext.defaultParallelism
        n_spans = max(
            at_least, math.ceil(n_rows / min(ROWS_PER_DELIVERY, ROWS_PER_CORE * cores))
        )
        probabilities = [span / n_spans for span in range(1, n_spans + 1)]
        quantiles = percentile_approx(
            arrival, probabilities, _SAMPLES_PER_SPAN * n_spans
        )
        bounds, max_arrival = df.agg(quantiles, F.max(arrival)).first()
        partition_cols = {
            _SPAN: _span_upper_bound(arrival, sorted({*bounds[:-1], max_arrival}))
        }
        if self.lanes:
            partition_cols[_LANE] = col(self.lanes)
        staged = df.withColumns(partition_cols)
        if n_spans > MAX_SPANS_PER_TASK:
            staged = staged.hint("rebalance", _SPAN)
        rows_per_file = max(n_rows // (n_spans * MIN_FILES_PER_SPAN), MIN_ROWS_PER_FILE)
        writer = staged.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
            *partition_cols
        )
        with eager_shuffle_cleanup(df.sparkSession):
            writer.mode("overwrite").parquet(self._staged)
        return self._spans(self._staged)
