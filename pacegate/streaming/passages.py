"""Streaming transformations on passages, with state bounded by the watermark."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from pacegate.detection.readings import (
    MATCH_WINDOW,
    SIGHTING_KEYS,
    Feeds,
    get_identified_readings,
    select_readings,
    speeding,
    with_speeding_flag,
)
from pacegate.detection.segments import filter_finite_readings
from pacegate.functions.times import SECOND, seconds_between, add_duration, utc_date
from pacegate.operators.intervals import TimeBounds, interval_anti_join
from pacegate.operators.joins import broadcast_if_small, salted_lookup
from pacegate.sources.json_objects import is_json_object
from pacegate.storage.tables import Table
from pacegate.streaming.lateness import is_on_time, watermark_delay
from pacegate.streaming.sinks import batch_sink, write_batch_part

TRAFFIC_WINDOW = timedelta(minutes=10)
TRAFFIC_SLIDE = timedelta(minutes=5)

CAMERA_WINDOW_KEY = ["camera_id", "window_start"]

DROP_REASONS = ["malformed", "no_time", "early", "late", "no_plate"]

ALERTS_SCHEMA = (
    "car_plate STRING, camera_id BIGINT, passed_at TIMESTAMP, speed_reading DOUBLE, "
    "speed_limit INT, owner_name STRING, owner_addr STRING"
)


def deduplicate_readings(messages: DataFrame) -> DataFrame:
    """Deduplicate the readings in a stream of on-time, decoded messages."""
    source_cols = ["topic", "event_id"]
    passed_date = utc_date("passed_at").alias("passed_date")
    deduplicated = select_readings(messages, *source_cols).dropDuplicates()
    return deduplicated.select(
        *source_cols, *SIGHTING_KEYS, passed_date, "speed_reading"
    )


def _timing_drop_reason(arrival_col: str, allowed_lateness: timedelta) -> Column:
    """Label a passage "early" or "late"; null if it is on time or has no timestamp."""
    is_early = col(arrival_col) < col("passed_at")
    return when(is_early, "early").when(
        ~is_on_time(arrival_col, allowed_lateness), "late"
    )


def set_aside(
    messages: DataFrame, arrival_col: str, allowed_lateness: timedelta
) -> DataFrame:
    """Return the decoded messages rejected from the archive, with a ``reason`` column."""
    timing_reason = _timing_drop_reason(arrival_col, allowed_lateness)
    reason = when(col("passed_at").isNull(), "undecodable").otherwise(timing_reason)
    labeled = messages.select(
        "msg_id", "topic", "payload", "received_at", reason.alias("reason")
    )
    return labeled.dropna(subset="reason")


def dropped(
    messages: DataFrame, arrival_col: str, allowed_lateness: timedelta
) -> DataFrame:
    """Return the decoded messages that detection cannot use, with the first applicable ``reason``."""
    null_time_reason = when(is_json_object(col("payload")), "no_time").otherwise(
        "malformed"
    )
    reason = coalesce(
        when(col("passed_at").isNull(), null_time_reason),
        _timing_drop_reason(arrival_col, allowed_lateness),
        when(col("car_plate").isNull(), "no_plate"),
    )
    labeled = messages.select(
        "msg_id",
        "topic",
        "received_at",
        "payload",
        "passed_at",
        seconds_between("passed_at", "received_at").alias("delay_seconds"),
        reason.alias("reason"),
    )
    drop_counts = [count_if(col("reason") == name).alias(name) for name in DROP_REASONS]
    kept_count = count_if(col("reason").isNull()).alias("kept")
    return labeled.observe("camera messages", kept_count, *drop_counts).dropna(
        subset="reason"
    )


def alert_sink(
    passages: DataFrame, cameras: DataFrame, registry: DataFrame, table: Table
) -> DataStreamWriter:
    """Write each distinct speeding reading, with its owner, in the micro-batch it arrives in.

    The registry is first filtered to the batch's plates, so a small batch never shuffles it.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        plates = broadcast_if_small(
            batch.select("car_plate").distinct(), sized_like=batch
        )
        owners = registry.join(plates, "car_plate", "left_semi")
        write_batch_part(table, salted_lookup(batch, owners, ["car_plate"]), batch_id)

    return batch_sink(speeding(passages, cameras), write_batch)


def unmatched(feeds: Feeds, window: timedelta = MATCH_WINDOW) -> DataFrame:
    """Return distinct feed A passages with no matching plate on feed B within the window."""
    seen_on_a = get_identified_readings(feeds.a).select(*SIGHTING_KEYS).dropDuplicates()
    seen_on_b = (
        get_identified_readings(feeds.b)
        .select("car_plate", "passed_at")
        .dropDuplicates()
    )
    return interval_anti_join(
        seen_on_a, seen_on_b, ["car_plate"], "passed_at", TimeBounds(after=window)
    )


def unmatched_at_end(
    passages: DataFrame, allowed_lateness: timedelta, window: timedelta = MATCH_WINDOW
) -> DataFrame:
    """Return the unmatched passages left in streaming state after an archive is fully replayed.

    No later row will advance the watermark past them, so they are computed with a batch query.
    It looks back far enough to overlap the stream's output.
    """
    valid = passages.filter(
        is_on_time("sent_at", allowed_lateness) & col("car_plate").isNotNull()
    )
    latest_by_feed = valid.filter(col("producer_id").isin("A", "B")).groupBy(
        "producer_id"
    )
    latest_by_feed = latest_by_feed.agg(F.max("passed_at").alias("passed_at"))
    # The watermark follows the slower feed, and does not advance until both have data.
    watermark = when(
        count("*") == 2,
        add_duration(F.min("passed_at"), -watermark_delay(allowed_lateness)),
    )
    cutoff_micros = latest_by_feed.agg(
        unix_micros(add_duration(watermark, -2 * window))
    ).first()[0]
    if cutoff_micros is not None:
        valid = valid.filter(col("passed_at") >= timestamp_micros(lit(cutoff_micros)))
    return unmatched(Feeds.split(valid), window)


def traffic_windows(passages: DataFrame, cameras: DataFrame) -> DataFrame:
    """Aggregate volume, speed and speeding of distinct readings per known camera and sliding window."""
    length, slide = (
        f"{duration // SECOND} seconds" for duration in (TRAFFIC_WINDOW, TRAFFIC_SLIDE)
    )
    aggregations = {
        "n_passages": count("*"),
        "n_speeding": count_if("is_speeding"),
        "avg_speed": avg("speed_reading"),
        "max_speed": F.max("speed_reading"),
    }
    return (
        with_speeding_flag(
            select_readings(filter_finite_readings(passages)).dropDuplicates(),
            cameras,
            "inner",
        )
        .groupBy("camera_id", F.window("passed_at", length, slide))
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
        .withColumn("window_start", col("window.start"))
        .select(
            *CAMERA_WINDOW_KEY,
            *aggregations,
            utc_date("window_start").alias("window_date"),
        )
    )
