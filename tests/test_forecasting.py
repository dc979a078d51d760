"""Evaluate predictions on held-out days and check that removing those days does not change them."""

import math
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pytest

from pacegate.forecasting import queries
from pacegate.functions.times import midnight
from pacegate.plans.statements import load_sql_statement
from tests.builders import CAMERAS, entry, write_tables
from tests.results import assert_matches_sql, assert_same_rows, rows, values

# Maps each job to the SQL statement for its observed columns and to its prediction column.
OBSERVED = {
    queries.forecast_daily_violations: ("daily_outcomes", "forecast"),
    queries.forecast_hourly_violations: ("hourly_outcomes", "forecast"),
    queries.predict_hotspots: ("hot_hours", "score"),
    queries.predict_repeat_offenders: ("reoffences", "score"),
}


def area_under_roc(scores, labels):
    ranks = pd.Series(scores).rank()
    positive = pd.Series(labels)
    n_positive = positive.sum()
    n_negative = (~positive).sum()
    return (ranks[positive].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def with_documents(data_dir, target_dir: Path, query):
    """Mirror a data directory, replacing its violation documents with the query result.

    The query reads the original documents from the ``stored`` view.
    """
    for name in ("cameras.parquet", "holidays.parquet"):
        (target_dir / name).symlink_to(Path(data_dir, name))
    documents = duckdb.read_parquet(f"{data_dir}/violation_docs.parquet")
    documents.query("stored", query).write_parquet(
        str(target_dir / "violation_docs.parquet")
    )
    return str(target_dir)


def dated_before_sql(cutoff_date):
    return f"SELECT * FROM stored WHERE violation_date < '{cutoff_date}'"


def starting_before_sql(cutoff):
    filter_expr = (
        f"[entry FOR entry IN violations IF entry.timestamp_start < '{cutoff}:00+00']"
    )
    return f"SELECT * REPLACE ({filter_expr} AS violations) FROM stored"


@pytest.mark.parametrize("job", OBSERVED)
def test_edge_cases_give_exact_outcomes_and_predictions_in_range(
    spark, odd, as_if_large, job
):
    statement_name, prediction_col = OBSERVED[job]
    result = job(spark, odd)
    assert (
        assert_matches_sql(
            result.drop(prediction_col), odd, load_sql_statement(statement_name)
        )
        > 0
    )
    for value in values(result, prediction_col):
        assert 0 <= value < math.inf and (prediction_col == "forecast" or value <= 1)


@pytest.mark.parametrize(
    ("job", "past"),
    [
        (queries.forecast_daily_violations, dated_before_sql("2024-02-26")),
        (queries.forecast_hourly_violations, starting_before_sql("2024-02-26 00:00")),
    ],
)
def test_forecast_beats_previous_week_baseline_without_data_leakage(
    spark, large_sample, tmp_path, caplog, job, past
):
    caplog.set_level("INFO", "pacegate")
    result = job(spark, large_sample)
    assert_matches_sql(
        result.drop("forecast"), large_sample, load_sql_statement(OBSERVED[job][0])
    )

    def sum_squared_errors(column):
        return sum(
            (value - actual) ** 2 for value, actual in rows(result, column, "actual")
        )

    assert sum_squared_errors("forecast") < 0.8 * sum_squared_errors("baseline")
    assert "Root mean squared errors" in caplog.text
    no_holdout_df = job(spark, with_documents(large_sample, tmp_path, past))
    assert_same_rows(rows(no_holdout_df.drop("actual")), rows(result.drop("actual")))


def test_historical_holiday_uplift_scales_to_current_level(spark, tmp_path):
    cutoff = date(2024, 2, 26)
    old_holiday = date(2021, 5, 5)
    days = [cutoff - timedelta(days=days_ago) for days_ago in range(1, 1200)]
    counts = {
        day: 3 if day == old_holiday else 1 if day.year < 2023 else 10 for day in days
    }
    documents = [
        (i, "P", day, [entry("v", midnight(day))] * n)
        for i, (day, n) in enumerate(counts.items())
    ]
    holidays = [(old_holiday, "then"), (cutoff, "now")]
    data_dir = write_tables(
        tmp_path, cameras=CAMERAS[:1], holidays=holidays, violation_docs=documents
    )

    for job in (queries.forecast_daily_violations, queries.forecast_hourly_violations):
        forecasts = [
            value for value in values(job(spark, data_dir, days=2), "forecast") if value
        ]
        assert forecasts == pytest.approx([10, 30], rel=0.01)


def test_violations_before_training_window_affect_hotspot_scores(
    spark, large_sample, tmp_path
):
    predicate = "violation_date < '2022-01-01' AND violations[1].camera_id_start = 156"
    oversample_sql = f"FROM stored UNION ALL SELECT stored.* FROM stored, range(50) WHERE {predicate}"
    scores = [
        values(queries.predict_hotspots(spark, data_dir, training_weeks=2), "score")
        for data_dir in (
            large_sample,
            with_documents(large_sample, tmp_path, oversample_sql),
        )
    ]
    assert scores[0] != pytest.approx(scores[1], abs=1e-3)


def test_hotspot_scores_meet_min_auc_without_data_leakage(
    spark, large_sample, tmp_path, caplog
):
    caplog.set_level("INFO", "pacegate")
    result = queries.predict_hotspots(spark, large_sample)
    assert_matches_sql(
        result.drop("score"), large_sample, load_sql_statement("hot_hours")
    )

    auc = area_under_roc(*zip(*rows(result, "score", "is_hot")))
    assert auc >= 0.65
    assert float(caplog.messages[-1].split()[-1]) == pytest.approx(auc, abs=0.002)

    history_dir = with_documents(
        large_sample, tmp_path, starting_before_sql("2024-03-01 17:00")
    )
    cutoff_filter = "hour_start <= TIMESTAMP '2024-03-01 17:00:00Z'"
    scores = [
        rows(scored_df.where(cutoff_filter).drop("is_hot"))
        for scored_df in (queries.predict_hotspots(spark, history_dir), result)
    ]
    assert_same_rows(*scores)


def test_repeat_offenders_are_ranked_without_data_leakage(
    spark, large_sample, tmp_path
):
    result = queries.predict_repeat_offenders(spark, large_sample)
    assert_matches_sql(
        result.drop("score"), large_sample, load_sql_statement("reoffences")
    )

    scores, prior_counts, labels = zip(*rows(result, "score", "n_prior", "reoffended"))
    assert area_under_roc(scores, labels) >= area_under_roc(prior_counts, labels) - 0.01

    history_dir = with_documents(large_sample, tmp_path, dated_before_sql("2023-12-12"))
    no_holdout_df = queries.predict_repeat_offenders(spark, history_dir)
    assert_same_rows(
        rows(no_holdout_df, "car_plate", "score"), rows(result, "car_plate", "score")
    )
