"""Log the observed metrics of streaming queries so that no row is dropped silently."""

import logging
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Condition

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

log = logging.getLogger(__name__)

_WAIT_SECONDS = 30


def format_counts(counts: Mapping[str, int]) -> str:
    """Format counts as text, such as "3 kept, 1 late"."""
    return ", ".join(f"{n} {reason.replace('_', ' ')}" for reason, n in counts.items())


class _ObservedCountsListener(StreamingQueryListener):
    """Accumulates observed counts per query run."""

    def __init__(self) -> None:
        self.totals: dict[tuple[str, str], Counter[str]] = defaultdict(Counter)
        self._ended: set[str] = set()
        self._changed = Condition()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        log.debug("Query %s has started", event.id)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        for name, row in sorted(progress.observedMetrics.items()):
            self.totals[str(progress.runId), name].update(row.asDict())
            log.info(
                "Batch %d, %s: %s", progress.batchId, name, format_counts(row.asDict())
            )
        if n_dropped := sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ):
            log.warning(
                "Batch %d dropped %d rows behind the watermark",
                progress.batchId,
                n_dropped,
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        with self._changed:
            self._ended.add(str(event.runId))
            self._changed.notify_all()

    def await_end(self, run_ids: set[str]) -> None:
        """Wait for each run's termination event. Events are asynchronous, and that one comes last."""
        with self._changed:
            self._changed.wait_for(lambda: run_ids <= self._ended, _WAIT_SECONDS)


@contextmanager
def reported(spark: SparkSession) -> Iterator[list[StreamingQuery]]:
    """Yield a list for registering started queries. On exit, stop them and log their total counts."""
    listener, queries = _ObservedCountsListener(), []
    spark.streams.addListener(listener)
    try:
        yield queries
    finally:
        for query in queries:
            query.stop()
        run_ids = {str(query.runId) for query in queries}
        listener.await_end(run_ids)
        spark.streams.removeListener(listener)
        for (run_id, name), counts in sorted(listener.totals.items()):
            if run_id in run_ids:
                log.info("In all, %s: %s", name, format_counts(counts))
