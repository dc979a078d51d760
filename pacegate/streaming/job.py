"""Shared setup for streaming jobs: input sources, output folder and checkpoint location."""

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import cached_property, reduce
from typing import Annotated, TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from pacegate.detection import traces
from pacegate.detection.readings import MATCH_WINDOW, AverageMethod, Feeds
from pacegate.functions.parsing import parse_time_parameter
from pacegate.records.store import ViolationStore
from pacegate.sources import camera_messages, feed_messages
from pacegate.sources.dataset import Dataset
from pacegate.sources.topics import recommended_batch_mb, open_topics
from pacegate.storage.files import checkpoint
from pacegate.storage.tables import OutputFolder
from pacegate.streaming.lateness import ALLOWED_LATENESS, punctual, watermark_delay
from pacegate.streaming.matching import StreamMatcher
from pacegate.streaming.replay import Replay
from pacegate.streaming.runner import run_streams
from pacegate.streaming.sinks import CrossBatchState, store_writer

REPLAY_BATCHES = 2


class StreamOptions(TypedDict, total=False):
    """Options common to all streaming jobs.

    If ``broker`` is set, the job reads that broker's topics. Otherwise it replays the
    archive tables in the data folder.
    """

    output: Annotated[str | None, "folder for the job's tables"]
    progress: Annotated[
        str | None, "folder for the saved progress, else inside the output"
    ]
    broker: Annotated[
        str | None, "kafka://host:port, or a folder that holds the topics"
    ]
    every: Annotated[
        float | None, "keep running, with a batch at this many seconds' interval"
    ]
    resent: Annotated[
        bool, "the topics hold old passages; let only the watermark judge lateness"
    ]
    until: Annotated[
        str | None, "leave archived rows that arrived from this time on for later"
    ]
    batches: Annotated[int | None, "least number of spans into which an archive is cut"]
    batch_mb: Annotated[
        float | None, "megabytes of each topic in one batch; the rest waits"
    ]
    allowance_hours: Annotated[
        float | None, "how late a passage may arrive; by default 24"
    ]


class StreamJob:
    """A named streaming job. Get its input from a source method, then ``run`` its sinks.

    Rerunning with the same output and progress folders resumes from the last checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        name: str,
        *,
        output: str | None = None,
        progress: str | None = None,
        broker: str | None = None,
        every: float | None = None,
        resent: bool = False,
        until: str | None = None,
        batches: int | None = None,
        batch_mb: float | None = None,
        allowance_hours: float | None = None,
    ) -> None:
        if allowance_hours is not None and allowance_hours < 0:
            raise ValueError("The allowance for late passages cannot be negative")
        if every is not None and not broker:
            raise ValueError("Only a job with a broker can keep running at an interval")
        if until and broker:
            raise ValueError("Only a job on an archive can stop at an arrival time")
        self.spark = spark
        self.data = Dataset(spark, data_dir)
        self.output = OutputFolder(spark, output)
        self.progress = (progress or f"{self.output.path}/progress") + f"/{name}"
        batch_mb = batch_mb or recommended_batch_mb(spark)
        self.topics = open_topics(spark, broker, batch_mb) if broker else None
        self.every = every
        self.arrival = "passed_at" if resent else "received_at"
        self.allowance = (
            ALLOWED_LATENESS
            if allowance_hours is None
            else timedelta(hours=allowance_hours)
        )
        self.until = parse_time_parameter(until) if until else None
        self.batches = batches or REPLAY_BATCHES
        self._replay: Replay | None = None

    @property
    def reads_to_the_end(self) -> bool:
        """Whether this run reads an archive to its end, so no more input can arrive."""
        return not self.topics and not self.until

    @cached_property
    def cameras(self) -> DataFrame:
        """A startup snapshot of the cameras, so reloading the table cannot break the job."""
        return checkpoint(self.data.cameras)

    def camera_feeds(self, arrival: str | None = None) -> Feeds:
        """Return on-time passages from the three camera topics, each with its own watermark.

        ``arrival`` overrides the message column used as the arrival time.
        """
        topics = self.topics or self._replayed(
            self.data.camera_messages, "received_at", "topic"
        )
        feeds = [
            self.punctual(camera_messages.decode(topics.stream(topic)), topic, arrival)
            for topic in camera_messages.TOPICS.values()
        ]
        return Feeds(*feeds)

    def camera_streams(self) -> dict[str, DataFrame]:
        """Return all decoded camera messages: one stream per live topic, or one for the archive."""
        if self.topics:
            streams = {
                name: self.topics.stream(name)
                for name in camera_messages.TOPICS.values()
            }
        else:
            streams = {
                "archive": self._replayed(
                    self.data.camera_messages, "received_at"
                ).stream()
            }
        return {
            name: camera_messages.decode(messages) for name, messages in streams.items()
        }

    def passage_feeds(self) -> Feeds:
        """Like ``camera_feeds``, but replay the passage table when there is no broker."""
        if self.topics:
            return self.camera_feeds()
        feeds = zip(Feeds.split(self._sent_passages()), camera_messages.TOPICS)
        return Feeds(
            *(self.punctual(feed, f"feed {name}", "sent_at") for feed, name in feeds)
        )

    def passages(self) -> DataFrame:
        """Union all on-time passages. Per-topic watermarks keep a lagging topic from losing rows."""
        return reduce(DataFrame.union, self.passage_lanes())

    def passage_lanes(self) -> Sequence[DataFrame]:
        """Return on-time passages as one watermarked stream per topic, or one for the archive."""
        if self.topics:
            return self.camera_feeds()
        return [self.punctual(self._sent_passages(), "archive", "sent_at")]

    def punctual(
        self, passages: DataFrame, name: str, arrival: str | None = None
    ) -> DataFrame:
        """Keep passages within the allowed lateness and report drop counts under ``name``."""
        return punctual(passages, arrival or self.arrival, self.allowance, name)

    def feed_entries(self) -> DataFrame:
        """Return the decoded entries of the violation feed."""
        if self.topics:
            return feed_messages.decode(self.topics.stream(feed_messages.TOPIC))
        return feed_messages.decode(
            self._replayed(self.data.feed_messages, "received_at").stream()
        )

    def carryover(self, schema: str) -> CrossBatchState:
        """Return state for rows carried between micro-batches, stored in the checkpoint folder."""
        return CrossBatchState(
            OutputFolder(self.spark, self.progress).table("carryover", schema)
        )

    def matching(
        self,
        streams: Sequence[DataFrame],
        rule: Callable[..., DataFrame],
        max_gap: timedelta,
    ) -> StreamMatcher:
        """Build a matcher that applies a rule to on-time passages buffered in the checkpoint folder."""
        delay = watermark_delay(self.allowance)
        return StreamMatcher(streams, rule, max_gap, delay, f"{self.progress}/held")

    def trace_violations(
        self,
        feeds: Feeds,
        cameras: DataFrame,
        window: timedelta = MATCH_WINDOW,
        method: AverageMethod = "mean_speed",
    ) -> StreamMatcher:
        """Build a matcher for the three-camera rule. A trace spans at most two windows."""

        def detect_violations(*passages: DataFrame) -> DataFrame:
            return traces.violations(Feeds(*passages), cameras, window, method)

        return self.matching(feeds, detect_violations, 2 * window)

    def run(self, waits_for_watermark: bool = False, **sinks: DataStreamWriter) -> None:
        """Run the named sinks on this job's input streams."""
        run_streams(
            self.spark,
            sinks,
            self.progress,
            deliveries=(
                self._replay.deliveries(self.batches, self.until)
                if self._replay
                else ()
            ),
            every=self.every,
            waits_for_watermark=waits_for_watermark,
        )

    def run_into(
        self, store: ViolationStore, matcher: StreamMatcher, echo_rows: int = 0
    ) -> None:
        """Stream violations into a store, then merge them into its daily records."""
        try:
            self.run(store=matcher.sink(store_writer(store, echo_rows)))
        except KeyboardInterrupt:
            store.fold()
            raise
        store.fold()

    def _sent_passages(self) -> DataFrame:
        return self._replayed(
            self.data.passages.drop("event_id", "batch_id"), "sent_at"
        ).stream()

    def _replayed(
        self, df: DataFrame, arrival: str, partition_col: str | None = None
    ) -> Replay:
        self._replay = Replay(df, arrival, self.progress, partition_col)
        return self._replay
