"""Streaming job entry points. Each accepts ``StreamOptions`` and returns its stored output."""

from datetime import timedelta
from functools import partial, reduce
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from pacegate.analytics import panels
from pacegate.analytics.hotspots import CAMERA_HOUR_KEYS, HOTSPOT_THRESHOLD
from pacegate.analytics.vehicles import REPEAT_THRESHOLD
from pacegate.detection import segments, traces
from pacegate.detection.readings import MATCH_MINUTES, AverageMethod
from pacegate.functions.speeds import HIGH_SPEED, LOW_SPEED
from pacegate.records.entries import RECORD_KEY, daily_records
from pacegate.records.store import ViolationStore
from pacegate.records.upkeep import deduplicate_violations
from pacegate.registry.owners import read_registry
from pacegate.storage.files import checkpoint
from pacegate.storage.tables import OutputFolder
from pacegate.streaming import feed, passages
from pacegate.streaming.job import StreamJob, StreamOptions
from pacegate.streaming.sinks import (
    MAX_ECHO_ROWS,
    append_sink,
    upsert_sink,
    write_batch_part,
)


def stream_detect_violations(
    spark: SparkSession,
    data_dir: str,
    *,
    window_minutes: float = MATCH_MINUTES,
    method: AverageMethod = "mean_speed",
    echo: bool = False,
    echo_rows: int = MAX_ECHO_ROWS,
    **options: Unpack[StreamOptions],
) -> DataFrame:
    """Consume the three camera topics and store each violation in a complete trace exactly once.

    A violation appears in its plate's daily record as of the batch that completes its trace.
    ``echo`` also prints up to ``echo_rows`` violations per batch.
    """
    job = StreamJob(spark, data_dir, "detection", **options)
    store = ViolationStore(job.output)
    window = timedelta(minutes=window_minutes)
    matcher = job.trace_violations(job.camera_feeds(), job.cameras, window, method)
    job.run_into(store, matcher, echo_rows if echo else 0)
    return store.violations()


def stream_three_camera_traces(
    spark: SparkSession,
    data_dir: str,
    *,
    window_minutes: float = MATCH_MINUTES,
    **options: Unpack[StreamOptions],
) -> DataFrame:
    """Store each complete three-camera trace as one wide row, as evidence for a notice."""
    job = StreamJob(spark, data_dir, "traces", **options)
    feeds = job.camera_feeds().distinct()
    complete_traces = traces.traces(
        feeds, job.cameras, timedelta(minutes=window_minutes)
    )
    table = job.output.table_for("traces", complete_traces)
    job.run(traces=append_sink(complete_traces, table))
    return table.read()


def stream_upsert_daily_records(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Upsert streamed violations into an existing store and count the additions per record.

    If the output store does not exist, it is seeded with a compacted copy of the data folder's.
    """
    job = StreamJob(spark, data_dir, "daily_records", **options)
    store = ViolationStore(job.output)
    initial = deduplicate_violations(job.data.documents)
    store.start_from(daily_records(initial))
    # Materialize the counts now, since the data folder's store may be the one being updated.
    initial_counts = checkpoint(
        initial.groupBy(*RECORD_KEY).agg(count("*").alias("n_initial"))
    )
    job.run_into(store, job.trace_violations(job.passage_feeds(), job.cameras))
    return (
        store.record_sizes("n_violations")
        .join(initial_counts, RECORD_KEY, "left")
        .withColumn("n_added", col("n_violations") - zeroifnull("n_initial"))
        .drop("n_initial")
    )


def stream_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    stop_at: str = "2024-02-24T08:00:00",
) -> DataFrame:
    """Simulate a restart: detect up to a send time, stop, resume, and compare violation counts.

    The second run resumes from the first run's checkpoint, so it reads only the later
    passages and still completes the traces that span the restart.
    """
    folder = OutputFolder(spark, output)
    store = ViolationStore(folder)

    def run_detection(until: str | None) -> None:
        job = StreamJob(
            spark, data_dir, "restart", output=folder.path, until=until, batches=1
        )
        job.run_into(store, job.trace_violations(job.passage_feeds(), job.cameras))

    counts_at_stop = folder.table(
        "at_stop", "car_plate STRING, violation_date DATE, n_at_stop BIGINT"
    )
    if not counts_at_stop.exists():
        run_detection(until=stop_at)
        counts_at_stop.create(store.record_sizes("n_at_stop"))
    run_detection(until=None)
    final_counts = store.record_sizes("n_final")
    return final_counts.join(counts_at_stop.read(), RECORD_KEY, "left").fillna(
        {"n_at_stop": 0}
    )


def stream_any_rule_violations(
    spark: SparkSession,
    data_dir: str,
    *,
    window_minutes: float = MATCH_MINUTES,
    **options: Unpack[StreamOptions],
) -> DataFrame:
    """Detect speeding along a whole road, from single readings or segment distance over time.

    Each violation is appended to ``live_road_violations`` by the batch that detects it.
    """
    job = StreamJob(spark, data_dir, "road_rule", **options)
    window = timedelta(minutes=window_minutes)

    def detect_violations(*dfs: DataFrame) -> DataFrame:
        all_passages = reduce(DataFrame.union, dfs)
        return segments.violations(all_passages, job.cameras, window, "distance_speed")

    streams = job.passage_lanes()
    table = job.output.table_for(
        "live_road_violations", detect_violations(*streams), "violation_date"
    )
    matcher = job.matching(streams, detect_violations, window)
    job.run(violations=matcher.sink(partial(write_batch_part, table)))
    return table.read()


def stream_archive_passages(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Archive deduplicated on-time camera readings and quarantine all other messages.

    ``passage_archive`` is partitioned by date. Undecodable, early and late messages go to
    ``messages_set_aside``.
    """
    job = StreamJob(spark, data_dir, "archive", **options)
    streams = job.camera_streams()
    on_time = [job.punctual(stream, name) for name, stream in streams.items()]
    readings = passages.deduplicate_readings(reduce(DataFrame.union, on_time))
    all_messages = reduce(DataFrame.union, streams.values())
    rejected = passages.set_aside(all_messages, job.arrival, job.allowance)
    archive = job.output.table_for("passage_archive", readings, "passed_date")
    quarantine = job.output.table_for("messages_set_aside", rejected)
    job.run(
        archive=append_sink(readings, archive), aside=append_sink(rejected, quarantine)
    )
    return archive.read()


def stream_dropped_messages(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Quarantine every camera message that live detection cannot use, with the reason.

    Such a message is malformed, early, late, or missing its timestamp or plate. The delays in
    ``dropped_messages`` show what a different ``allowance_hours`` would retain. Counts of kept
    messages and of dropped messages by reason are logged.
    """
    job = StreamJob(spark, data_dir, "dropped", **options)
    all_messages = reduce(DataFrame.union, job.camera_streams().values())
    dropped = passages.dropped(all_messages, job.arrival, job.allowance)
    table = job.output.table_for("dropped_messages", dropped)
    job.run(dropped=append_sink(dropped, table))
    return table.read()


def stream_instant_alerts(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Emit an alert with the vehicle's owner as soon as a reading exceeds the speed limit.

    Owners come from a registry snapshot taken at job start. Duplicate readings alert only once.
    """
    job = StreamJob(spark, data_dir, "alerts", **options)
    table = job.output.table("alerts", passages.ALERTS_SCHEMA)
    registry = checkpoint(read_registry(job.data))
    job.run(alerts=passages.alert_sink(job.passages(), job.cameras, registry, table))
    return table.read()


def stream_unmatched_passages(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Report vehicles seen on feed A but not on feed B within the match window.

    A live topic may still deliver matches for its last day. A fully replayed archive
    cannot, so its last day is finalized too.
    """
    job = StreamJob(spark, data_dir, "unmatched", **options)
    unmatched = passages.unmatched(job.passage_feeds())
    table = job.output.table_for("unmatched_passages", unmatched)
    job.run(unmatched=append_sink(unmatched, table), waits_for_watermark=True)
    if not job.reads_to_the_end:
        return table.read()
    remaining = passages.unmatched_at_end(job.data.passages, job.allowance).subtract(
        table.read()
    )
    return table.read().union(job.output.save("unmatched_at_end", remaining))


def stream_traffic_windows(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Maintain volume, speed and speeding metrics per camera over ten-minute sliding windows.

    Windows slide every five minutes. A window's row is upserted by each batch that adds to it,
    until the allowed lateness has elapsed.
    """
    job = StreamJob(spark, data_dir, "traffic", **options)
    windows = passages.traffic_windows(job.passages(), job.cameras)
    key_cols = passages.CAMERA_WINDOW_KEY
    table = job.output.table_for("traffic_windows", windows, "window_date", key_cols)
    job.run(windows=upsert_sink(windows, table, key_cols))
    return table.read().drop("window_date")


def stream_count_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    minutes: int = 1,
    **options: Unpack[StreamOptions],
) -> DataFrame:
    """Maintain the live panel of violations per minute, with its min, max, mean and spikes.

    ``minutes`` sets the width of each bar; for example, 60 shows the last ten hours.
    """
    job = StreamJob(spark, data_dir, "count_panel", **options)
    width = timedelta(minutes=minutes)
    panel = job.output.table("count_panel", feed.COUNT_PANEL_SCHEMA)
    state = job.carryover(feed.POINTS_SCHEMA)
    filter_latest = partial(panels.in_latest_bars, bar=width)
    build_panel = partial(panels.count_panel, bar=width)
    job.run(
        panel=feed.panel_sink(
            job.feed_entries(), filter_latest, build_panel, state, panel
        )
    )
    return panel.read()


def stream_speed_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    high: float = HIGH_SPEED,
    low: float = LOW_SPEED,
    **options: Unpack[StreamOptions],
) -> DataFrame:
    """Maintain the live panel of the latest speeds, with percentiles, bands and sudden changes.

    The ``speed_panel`` table holds the latest 100 violations by start time.
    """
    job = StreamJob(spark, data_dir, "speed_panel", **options)
    panel = job.output.table("speed_panel", feed.SPEED_PANEL_SCHEMA)
    state = job.carryover(feed.POINTS_SCHEMA)
    filter_latest = feed.among_latest_speeds
    build_panel = partial(panels.speed_panel, high=high, low=low)
    job.run(
        panel=feed.panel_sink(
            job.feed_entries(), filter_latest, build_panel, state, panel
        )
    )
    return panel.read()


def stream_dedupe_feed(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Deduplicate the feed, which resends whole documents, to one row per violation.

    The first occurrence of each ID is appended to ``feed_violations``; later versions are ignored.
    """
    job = StreamJob(spark, data_dir, "dedupe", **options)
    table = job.output.table("feed_violations", feed.DELIVERED_SCHEMA)
    job.run(violations=feed.dedupe_sink(job.feed_entries(), table))
    return table.read()


def stream_hourly_hotspots(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: int = HOTSPOT_THRESHOLD,
    **options: Unpack[StreamOptions],
) -> DataFrame:
    """Maintain live violation counts per camera and hour, and flag the hotspots.

    Every batch updates the ``hourly_counts`` table, without waiting for the hour to end.
    """
    job = StreamJob(spark, data_dir, "hotspots", **options)
    counts = feed.hourly_counts(job.feed_entries(), job.cameras, threshold)
    table = job.output.table_for("hourly_counts", counts, "hour_date", CAMERA_HOUR_KEYS)
    job.run(counts=upsert_sink(counts, table, CAMERA_HOUR_KEYS))
    return table.read().drop("hour_date")


def stream_repeat_offenders(
    spark: SparkSession,
    data_dir: str,
    *,
    more_than: int = REPEAT_THRESHOLD,
    **options: Unpack[StreamOptions],
) -> DataFrame:
    """Flag a vehicle as a priority as soon as its violation count exceeds the threshold.

    The flag is appended to ``offender_flags`` once. Each batch appends updated counts for its
    flagged plates to ``offender_counts``, where a plate's maximum count is its current one.
    """
    job = StreamJob(spark, data_dir, "offenders", **options)
    flags = job.output.table("offender_flags", feed.FLAGS_SCHEMA)
    counts = job.output.table("offender_counts", feed.COUNTS_SCHEMA)
    job.run(flags=feed.offender_sink(job.feed_entries(), more_than, flags, counts))
    latest_counts = (
        counts.read()
        .groupBy("car_plate")
        .agg(F.max("n_violations").alias("n_violations"))
    )
    return latest_counts.join(flags.read(), "car_plate")
