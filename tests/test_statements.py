"""Compare every job that has an exact result with its reference SQL, executed in DuckDB."""

import pytest

from pacegate.plans.catalog import get_all_jobs, get_area_jobs
from pacegate.plans.statements import statement_texts
from tests.results import PARTIAL_SQL_REFERENCES, assert_matches_reference_sql, rows

JOBS_WITH_REFERENCE_SQL = [
    name
    for name in get_all_jobs()
    if name in statement_texts() or name in PARTIAL_SQL_REFERENCES
]

# Streaming jobs run on the edge-case data in test_restarts.py, which also covers interruptions.
BATCH_JOBS_WITH_REFERENCE_SQL = [
    name for name in JOBS_WITH_REFERENCE_SQL if name not in get_area_jobs("streaming")
]


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql_on_sample_tables(spark, sample, name):
    assert (
        assert_matches_reference_sql(name, get_all_jobs()[name](spark, sample), sample)
        > 0
    )


@pytest.mark.parametrize("name", BATCH_JOBS_WITH_REFERENCE_SQL)
def test_large_table_code_paths_match_reference_sql_on_edge_cases(
    spark, odd, as_if_large, name
):
    assert assert_matches_reference_sql(name, get_all_jobs()[name](spark, odd), odd) > 0


@pytest.mark.parametrize("name", get_all_jobs())
def test_job_handles_empty_tables(spark, empty, name):
    result = get_all_jobs()[name](spark, empty)
    if name in JOBS_WITH_REFERENCE_SQL:
        assert_matches_reference_sql(name, result, empty)
    elif name == "forecast_hourly_violations":
        assert rows(result, "actual", "baseline", "forecast") == [(0, 0, 0.0)] * 14 * 24
    else:
        assert rows(result) == []
