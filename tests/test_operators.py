"""Test the generic operators against brute-force results on skewed data with one hot key."""

import re
from collections import Counter
from datetime import UTC, datetime, timedelta
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, timestamp_seconds, when

from pacegate.operators import intervals, joins, percentiles
from pacegate.operators.components import connected_components
from pacegate.operators.intervals import TimeBounds
from pacegate.operators.ordered import (
    RunningAggregate,
    with_row_numbers,
    with_running_aggregates,
)
from tests.builders import TICK, frame
from tests.results import assert_same_rows, get_physical_plan, rows, values

pytestmark = pytest.mark.usefixtures("as_if_large")

KEYS = ["hot"] * 6 + ["warm", "cold", "", None]
WINDOW = timedelta(minutes=10)
JOIN_RANGES = [
    TimeBounds(after=WINDOW),
    TimeBounds(before=WINDOW),
    TimeBounds(before=WINDOW, same_instant=True),
    TimeBounds(WINDOW, WINDOW),
]
EVENT_SCHEMA = "id INT, key STRING, time TIMESTAMP"


def generate_boundary_events(seed):
    """Generate events on and around window and bucket boundaries, before and after the epoch."""
    rng = Random(seed)
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    grid = [
        epoch + step * WINDOW / 2 + offset * TICK
        for step in range(-60, 60)
        for offset in (-1, 0, 1)
    ]
    return [
        (event_id, rng.choice(KEYS), rng.choice([None] * 9 + grid))
        for event_id in range(150)
    ]


def expected_range_join(left, right, bounds):
    return [
        (left_row, right_row)
        for left_row in left
        for right_row in right
        if None not in left_row + right_row
        and left_row[1] == right_row[1]
        and -bounds.before <= right_row[2] - left_row[2] <= bounds.after
        and (bounds.same_instant or left_row[2] != right_row[2])
    ]


def max_partition_fraction(df):
    """Return the fraction of rows in the largest output partition."""
    sizes = Counter(values(df.withColumn("task", spark_partition_id()), "task"))
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("reach", JOIN_RANGES)
def test_interval_joins_match_brute_force(spark, reach):
    left = frame(spark, EVENT_SCHEMA, generate_boundary_events(1))
    right = frame(spark, EVENT_SCHEMA, generate_boundary_events(2))
    pairs = [
        (left_row[0], right_row[0])
        for left_row, right_row in expected_range_join(
            generate_boundary_events(1), generate_boundary_events(2), reach
        )
    ]
    matched_ids = {left_id for left_id, _ in pairs}

    renamed = right.toDF("partner", "key", "partner_time")
    joined = intervals.interval_join(
        left, renamed, ["key"], "time", "partner_time", reach
    )
    assert pairs and rows(joined, "id", "partner") == sorted(pairs)
    args = left, right, ["key"], "time", reach
    assert values(intervals.interval_semi_join(*args), "id") == sorted(matched_ids)
    assert values(intervals.interval_anti_join(*args), "id") == sorted(
        {*range(150)} - matched_ids
    )


def test_with_next_time_returns_earliest_match_in_window(spark):
    pairs = expected_range_join(
        generate_boundary_events(1),
        generate_boundary_events(2),
        TimeBounds(after=WINDOW),
    )
    expected = [
        (
            row[0],
            min(
                (right_row[2] for left_row, right_row in pairs if left_row == row),
                default=None,
            ),
        )
        for row in generate_boundary_events(1)
    ]
    left = frame(spark, EVENT_SCHEMA, generate_boundary_events(1))
    right = frame(spark, EVENT_SCHEMA, generate_boundary_events(2))
    result = intervals.with_next_time(left, right, ["key"], "time", WINDOW, "next")
    assert rows(result, "id", "next") == expected


def test_interval_join_distributes_hot_key_across_partitions(spark):
    event_time = timestamp_seconds(col("id") * 60)
    left = spark.range(5000).select(
        (col("id") >= 0).alias("key"), event_time.alias("time")
    )
    right = left.toDF("key", "later")
    joined = intervals.interval_join(
        left, right, ["key"], "time", "later", JOIN_RANGES[0]
    )
    assert max_partition_fraction(joined) < 0.25


def test_running_aggregates_span_partitions(spark):
    rng, numbers = Random(3), [None, *range(-5, 50)]
    data = [(index, rng.choice(KEYS), rng.choice(numbers)) for index in range(400)]
    result = with_running_aggregates(
        frame(
            spark, "place INT, key STRING, value BIGINT", rng.sample(data, len(data))
        ),
        ["key"],
        ["place"],
        sum_before=RunningAggregate(F.sum, "value", "earlier"),
        max_before=RunningAggregate(F.max, "value", "earlier"),
        min_after=RunningAggregate(F.min, "value", "later"),
        total=RunningAggregate(F.sum, "value", "all"),
    )

    def aggregate(agg_func, records, key):
        non_null = [
            value
            for _, row_key, value in records
            if row_key == key and value is not None
        ]
        return agg_func(non_null) if non_null else None

    assert rows(result) == [
        (
            index,
            key,
            value,
            aggregate(sum, data[:index], key),
            aggregate(max, data[:index], key),
        )
        + (aggregate(min, data[index + 1 :], key), aggregate(sum, data, key))
        for index, key, value in data
    ]
    assert max_partition_fraction(result.filter("total IS NOT NULL")) < 0.25


def test_row_numbers_are_consecutive_across_partitions(spark):
    shuffled = [(number * 3,) for number in Random(4).sample(range(500), 500)]
    numbered = with_row_numbers(
        frame(spark, "value INT", shuffled), ["value"], "number"
    )
    assert rows(numbered) == [(number * 3, number + 1) for number in range(500)]
    assert max_partition_fraction(numbered) < 0.25


def test_percentiles_match_numpy(spark):
    rng = Random(5)
    data = [
        (rng.choice(KEYS), rng.choice([None, 7.0, rng.random()])) for _ in range(600)
    ]
    data += [("single", 3.0), *[("few", value) for value in (1.0, 2.0, 3.0, 10.0)]]
    percentages = (0, 50, 75, 90, 100)
    ranked = percentiles.rank_values(
        frame(spark, "key STRING, x DOUBLE", data), ["key"], "x"
    )
    result = ranked.groupBy("key").agg(
        percentiles.mean(), *percentiles.percentiles(*percentages)
    )

    groups = {
        key: [x for row_key, x in data if row_key == key and x is not None]
        for key, _ in data
    }
    expected = [
        (key, np.mean(xs), *np.percentile(xs, percentages))
        for key, xs in groups.items()
    ]
    assert_same_rows(rows(result), expected)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_matches_plain_join_and_reduces_skew(spark, how):
    key = lit(KEYS)[col("id") % len(KEYS)]
    facts = spark.range(2000, numPartitions=40).select(key.alias("key"), "id")
    labels = [("hot", 1), ("cold", 2), ("unused", 3), (None, 4)]
    dimension = frame(spark, "key STRING, label INT", labels)

    salted = joins.salted_lookup(facts, dimension, ["key"], how)
    plain = facts.join(dimension, "key", how)
    assert rows(salted) == rows(plain)
    assert max_partition_fraction(salted) < 0.3 < 0.6 <= max_partition_fraction(plain)


def test_salted_lookup_handles_precomputed_counts_with_duplicate_dimension_keys(spark):
    key = when(col("id") < 60, "hot").otherwise("unknown")
    facts = spark.range(70, numPartitions=7).select(key.alias("key"), "id")
    dimension = frame(
        spark, "key STRING, label INT, n BIGINT", [("hot", 1, 60), ("hot", 2, 60)]
    )
    salted = joins.salted_lookup(facts, dimension, ["key"], "inner", fact_count="n")
    expected = [(i, label) for i in range(60) for label in (1, 2)]
    assert sorted(salted.select("id", "label").collect()) == expected
    assert max_partition_fraction(salted) < 1


def test_broadcast_if_small_respects_row_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_SMALL_ROWS", 10)

    def is_broadcast(row_count):
        dimension = joins.broadcast_if_small(spark.range(row_count))
        return "BroadcastHashJoin" in get_physical_plan(
            spark.range(99).join(dimension, "id")
        )

    assert is_broadcast(10) and not is_broadcast(11)


def test_is_small_respects_byte_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_SMALL_ROWS", 10)
    monkeypatch.setattr(joins, "MAX_SMALL_BYTES", 1000)
    assert joins.is_small(frame(spark, "plate STRING", [("A" * 900,), (None,)]))
    assert not joins.is_small(frame(spark, "plate STRING", [("A" * 1000,)]))
    assert not joins.is_small(
        frame(spark, "plates ARRAY<STRING>", [(["A" * 600, "B" * 600],)])
    )


@pytest.mark.parametrize("small_graph", [50, 1000])
def test_connected_components_handles_long_chains_stars_and_cycles(
    spark, monkeypatch, small_graph
):
    monkeypatch.setattr(joins, "MAX_SMALL_ROWS", small_graph)
    nodes = Random(6).sample(range(1000), 203)
    chain = nodes[:100]
    star = nodes[100:200]
    cycle = nodes[200:]
    edges = [
        *pairwise(chain),
        *[(leaf, star[0]) for leaf in star],
        *pairwise(cycle * 3),
    ]
    result = connected_components(frame(spark, "node INT, neighbour INT", edges))

    labels = rows(result)
    components = {
        frozenset(node for node, node_label in labels if node_label == label)
        for _, label in labels
    }
    assert components == {frozenset(chain), frozenset(star), frozenset(cycle)}
    assert len(labels) == len(nodes)
    # Size estimates that compound across iterations would quickly stall query planning.
    cost_plan = spark.sql("EXPLAIN COST FROM {result}", result=result).first()[0]
    assert "sizeInBytes" in cost_plan and not re.search(r"E\+\d{3}", cost_plan)
