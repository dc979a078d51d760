"""Trace-based detection: only a *trace*, a complete run across feeds A, B and C, is evaluated.

Each passage of a trace is strictly later than the previous one, by at most the matching window.
All matching combinations of passages are included, not only the nearest in time.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from pacegate.detection.readings import (
    MATCH_WINDOW,
    AverageMethod,
    Feeds,
    average,
    instantaneous,
    select_violations,
    with_speeding_flag,
)
from pacegate.functions.speeds import distance_speed, exceeds, mean_speed
from pacegate.functions.times import seconds_between, add_duration
from pacegate.operators.intervals import (
    TimeBounds,
    with_time_bucket,
    interval_join,
    interval_semi_join,
    interval_anti_join,
)
from pacegate.road.cameras import with_both_cameras
from pacegate.storage.files import checkpoint

_JOIN_KEYS = ["car_plate"]

# Maps each passage column to its alias, before the feed suffix is appended.
_FEED_COLUMN_ALIASES = {
    "event_id": "event_id",
    "camera_id": "camera_id",
    "passed_at": "timestamp",
    "speed_reading": "speed_reading",
    "speed_limit": "speed_limit",
    "is_speeding": "speed_flag_instant",
}


def _prepare_join_sides(feeds: Feeds, cameras: DataFrame) -> Feeds:
    def prepare_side(feed: DataFrame, side: str) -> DataFrame:
        flagged = with_speeding_flag(feed, cameras)
        aliases = {
            old: f"{new}_{side}"
            for old, new in _FEED_COLUMN_ALIASES.items()
            if old in flagged.columns
        }
        return flagged.select("car_plate", *aliases).withColumnsRenamed(aliases)

    return Feeds(*map(prepare_side, feeds, "abc"))


def _build_leg_columns(start: str, end: str) -> list[Column]:
    speed = mean_speed(col(f"speed_reading_{start}"), col(f"speed_reading_{end}"))
    return [
        speed.alias(f"avg_speed_reading_{start}{end}"),
        exceeds(speed, col(f"speed_limit_{end}")).alias(
            f"speed_flag_average_{start}{end}"
        ),
    ]


def _join_feeds_ab(sides: Feeds, window: timedelta) -> DataFrame:
    bucketed_b = with_time_bucket(sides.b, "timestamp_b", window)
    return interval_join(
        bucketed_b,
        sides.a,
        _JOIN_KEYS,
        "timestamp_b",
        "timestamp_a",
        TimeBounds(before=window),
    )


def match_feed_pairs(
    feeds: Feeds, cameras: DataFrame, window: timedelta = MATCH_WINDOW
) -> DataFrame:
    """Return one row per matched A-B passage pair, with its mean speed and violation flag."""
    output_columns = [
        f"{name}_{side}"
        for side in "ab"
        for name in ("event_id", "camera_id", "timestamp")
    ]
    joined = _join_feeds_ab(_prepare_join_sides(feeds, cameras), window)
    return joined.select("car_plate", *output_columns, *_build_leg_columns("a", "b"))


def traces(
    feeds: Feeds, cameras: DataFrame, window: timedelta = MATCH_WINDOW
) -> DataFrame:
    """Return one wide row per trace, with its readings, mean speeds and five violation flags."""

    def get_feed_columns(side: str) -> list[str]:
        names = ("camera_id", "timestamp", "speed_reading", "speed_flag_instant")
        return [f"{name}_{side}" for name in names]

    sides = _prepare_join_sides(feeds, cameras)
    # A streaming join allows one event-time column per input; recomputing makes this a plain column.
    joined_ab = _join_feeds_ab(sides, window).withColumn(
        "timestamp_a", add_duration("timestamp_a", timedelta(0))
    )
    joined = interval_join(
        joined_ab,
        sides.c,
        _JOIN_KEYS,
        "timestamp_b",
        "timestamp_c",
        TimeBounds(after=window),
    )
    return joined.select(
        "car_plate",
        *get_feed_columns("a"),
        *_build_leg_columns("a", "b"),
        *get_feed_columns("b"),
        *_build_leg_columns("b", "c"),
        *get_feed_columns("c"),
    )


def _filter_traced_passages(
    passages_b: DataFrame, feeds: Feeds, window: timedelta
) -> DataFrame:
    """Keep the feed B passages that have an earlier match on A and a later match on C."""
    passages_b = with_time_bucket(passages_b, "passed_at", window)
    matched_to_a = interval_semi_join(
        passages_b, feeds.a, _JOIN_KEYS, "passed_at", TimeBounds(before=window)
    )
    return interval_semi_join(
        matched_to_a, feeds.c, _JOIN_KEYS, "passed_at", TimeBounds(after=window)
    )


def _build_trace_legs(feeds: Feeds, window: timedelta) -> DataFrame:
    """Build the A-B and B-C legs of all traces without materializing their cross product."""
    # Deduplicate before joining; both uses of an outer feed (A or C) share its scan and shuffle.
    feeds = feeds.distinct()
    traced_b = _filter_traced_passages(feeds.b, feeds, window)
    aliases = {
        "camera_id": "camera_id",
        "passed_at": "timestamp",
        "speed_reading": "speed",
    }
    outer_passages = (
        feeds.a.withColumn("comes_first", lit(True))
        .union(feeds.c.withColumn("comes_first", lit(False)))
        .withColumnsRenamed({name: f"outer_{name}" for name in aliases})
    )
    joined = interval_join(
        traced_b,
        outer_passages,
        _JOIN_KEYS,
        "passed_at",
        "outer_passed_at",
        TimeBounds(window, window),
    )
    comes_first = col("comes_first")
    endpoint_columns = [
        when(use_outer, col(f"outer_{old}"))
        .otherwise(col(old))
        .alias(f"{new}_{suffix}")
        for suffix, use_outer in (("start", comes_first), ("end", ~comes_first))
        for old, new in aliases.items()
    ]
    is_in_order = comes_first == (col("outer_passed_at") < col("passed_at"))
    return joined.filter(is_in_order).select("car_plate", *endpoint_columns)


def violations(
    feeds: Feeds,
    cameras: DataFrame,
    window: timedelta = MATCH_WINDOW,
    method: AverageMethod = "mean_speed",
) -> DataFrame:
    """Return the instantaneous and average-speed violations within traces.

    A reading is listed once for each leg that it belongs to.
    """
    legs = with_both_cameras(
        _build_trace_legs(feeds, window),
        cameras,
        "speed_limit",
        "position_km",
        how="left",
    )
    length_km = col("end_position_km") - col("start_position_km")
    travel_seconds = seconds_between("timestamp_start", "timestamp_end")
    speed_by_method = {
        "mean_speed": mean_speed(col("speed_start"), col("speed_end")),
        "distance_speed": distance_speed(length_km, travel_seconds),
    }
    return select_violations(
        legs,
        instantaneous(
            "camera_id_start", "timestamp_start", "speed_start", "start_speed_limit"
        ),
        instantaneous("camera_id_end", "timestamp_end", "speed_end", "end_speed_limit"),
        average(speed_by_method[method], "end_speed_limit"),
    )


def find_missed_speeding(
    passages: DataFrame, cameras: DataFrame, window: timedelta = MATCH_WINDOW
) -> DataFrame:
    """Return the distinct speeding passages that are not part of any trace."""
    output_columns = [
        "car_plate",
        "producer_id",
        "camera_id",
        "passed_at",
        "speed_reading",
        "speed_limit",
    ]
    valid_passages = passages.filter(
        col("car_plate").isNotNull() & col("passed_at").isNotNull()
    )
    feeds = Feeds.split(valid_passages)
    passage_keys = ["car_plate", "passed_at"]
    traced_b = checkpoint(
        _filter_traced_passages(feeds.b.select(*passage_keys).distinct(), feeds, window)
    )

    flagged = with_speeding_flag(valid_passages, cameras, "inner")
    speeding_passages = checkpoint(
        flagged.filter("is_speeding").select(*output_columns).distinct()
    )
    speeding_feeds = Feeds.split(speeding_passages)
    return (
        speeding_passages.filter(~col("producer_id").isin(*"ABC"))
        .unionByName(
            interval_anti_join(
                speeding_feeds.a,
                traced_b,
                _JOIN_KEYS,
                "passed_at",
                TimeBounds(after=window),
            )
        )
        .unionByName(speeding_feeds.b.join(traced_b, passage_keys, "left_anti"))
        .unionByName(
            interval_anti_join(
                speeding_feeds.c,
                traced_b,
                _JOIN_KEYS,
                "passed_at",
                TimeBounds(before=window),
            )
        )
    )
