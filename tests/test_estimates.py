"""Test that approximate results match exact results within each job's error bound."""

from bisect import bisect_left, bisect_right
from datetime import timedelta
from random import Random

import pytest

from pacegate.analytics import queries, sketches
from pacegate.plans.statements import load_sql_statement
from tests.builders import CAMERAS, DAY, at, entry, passage, write_tables
from tests.results import rows, sql_rows, values

EXACT_VEHICLE_COUNTS_SQL = """
    SELECT
        camera_id, grain, date_trunc(grain, passed_at)::DATE, count(*), count(DISTINCT car_plate)
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM passages)
    SEMI JOIN cameras USING (camera_id)
    WHERE car_plate IS NOT NULL AND passed_at IS NOT NULL
    GROUP BY ALL
"""

SORTED_READINGS_SQL = """
    SELECT camera_id, passed_at::DATE, list(speed_reading ORDER BY speed_reading)
    FROM passages SEMI JOIN cameras USING (camera_id)
    WHERE passed_at IS NOT NULL AND isfinite(speed_reading)
    GROUP BY ALL
"""


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Write a dataset with far more plates and readings than any sketch can represent exactly."""
    rng = Random(7)
    passages = [
        passage(f"P{rng.randrange(50_000)}", "A", at("08:00", i % 2), rng.gauss(90, 15))
        for i in range(90_000)
    ]
    plates = [f"P{i}" for i in range(60_000)]
    plates += [
        f"OFTEN {count}" for count in (30_000, 400, 183, 150, 90) for _ in range(count)
    ]
    rng.shuffle(plates)
    entries = [entry("v", at("08:00"))]
    documents = [
        (i, plate, DAY + timedelta(i % 9), entries) for i, plate in enumerate(plates)
    ]
    input_dir = tmp_path_factory.mktemp("crowded")
    return write_tables(
        input_dir, cameras=CAMERAS, passages=passages, violation_docs=documents
    )


@pytest.fixture(params=["sample", "odd", "crowded"])
def data_dir(request, as_if_large):
    return request.getfixturevalue(request.param)


def test_distinct_vehicles_are_estimated_from_compact_stored_sketches(
    spark, data_dir, output
):
    estimated = rows(queries.approx_distinct_vehicles(spark, data_dir, output=output))
    exact = sql_rows(data_dir, EXACT_VEHICLE_COUNTS_SQL)

    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    for (*_, estimate), (*_, exact_count) in zip(estimated, exact):
        assert estimate >= 1 and abs(estimate - exact_count) <= max(
            0.05 * exact_count, 2
        )
    sketches_df = spark.read.parquet(f"{output}/plate_sketches.parquet")
    assert (
        max(map(len, values(sketches_df, "plates"))) < 2**sketches.REGISTER_BITS + 100
    )


def test_weekly_estimate_merges_sketches_from_previous_runs(spark, tmp_path, output):
    for day_offset, plates in enumerate(["PQ", "QR"]):
        passages = [
            passage(plate, "A", at("08:00", day_offset), 80.0) for plate in plates
        ]
        input_dir = write_tables(tmp_path / plates, cameras=CAMERAS, passages=passages)
        estimates_df = queries.approx_distinct_vehicles(spark, input_dir, output=output)
    assert rows(estimates_df.filter("grain = 'week'"), "n_passages", "n_vehicles") == [
        (4, 3)
    ]


def test_percentile_rank_error_is_within_one_percent(spark, data_dir):
    estimated = rows(queries.approx_speed_percentiles(spark, data_dir))
    exact = sql_rows(data_dir, SORTED_READINGS_SQL)

    assert [row[:3] for row in estimated] == [
        (*key, len(readings)) for *key, readings in exact
    ]
    for (_, _, n, *estimates), (*_, readings) in zip(estimated, exact):
        assert (
            readings[0] <= estimates[0] <= estimates[1] <= estimates[2] <= readings[-1]
        )
        for quantile, estimate in zip((0.5, 0.75, 0.9), estimates):
            assert bisect_left(readings, estimate) <= (quantile + 0.01) * n + 1
            assert bisect_right(readings, estimate) >= (quantile - 0.01) * n - 1


def test_finds_all_frequent_offenders_and_excludes_rare_ones(spark, data_dir):
    sql = f"SELECT car_plate, count(*) FROM ({load_sql_statement('stored_entries')}) GROUP BY ALL"
    exact = dict(sql_rows(data_dir, sql))
    total = sum(exact.values())

    offenders = rows(queries.approx_frequent_offenders(spark, data_dir))

    plates = {plate for plate, _, _ in offenders}
    assert len(plates) == len(offenders) > 0
    assert plates >= {plate for plate, count in exact.items() if count >= 0.002 * total}
    for plate, estimate, n_total in offenders:
        assert n_total == total
        assert exact[plate] >= 0.001 * total >= abs(estimate - exact[plate])
