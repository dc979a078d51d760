"""Helpers to collect and compare results, ignoring row order and floating-point rounding."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from pacegate.plans.statements import load_sql_statement

# Jobs with one free-form column: job -> (reference SQL for the other columns, column to ignore).
PARTIAL_SQL_REFERENCES = {
    "load_historic_violations": ("past_violations", "violation_id"),
    "stream_detect_violations": ("detected_violations", "violation_id"),
    "publish_then_detect": ("punctual_violations", "violation_id"),
    "detect_violations_any_rule": ("road_violations", "violation_id"),
    "publish_passage_messages": ("sent_passages", "payload"),
    "publish_violation_feed": ("published_documents", "payload"),
    "map_markers_all_days": ("violation_markers", "popup"),
}


def _sort_key(value: object) -> tuple:
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 7))
    if isinstance(value, datetime):
        return (1, value.timestamp())
    return (0,) if value is None or isinstance(value, list | dict) else (1, value)


def sort_rows(records: list[tuple]) -> list[tuple]:
    """Sort rows by each column in turn, with nulls first."""
    return sorted(records, key=lambda row: [_sort_key(value) for value in row])


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    return sort_rows(list(zip(*(column.to_pylist() for column in table.columns))))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all rows as sorted tuples, optionally selecting only the given columns."""
    return _to_sorted_tuples(df.select(*columns or "*").toArrow())


def values(df: DataFrame, column: str) -> list:
    """Collect one column as a sorted list."""
    return [value for (value,) in rows(df, column)]


def _run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query on the tables in a data directory and return sorted tuples."""
    return _to_sorted_tuples(_run_sql(data_dir, sql))


def _values_equal(first: object, second: object) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-9)
    return first == second


def assert_same_rows(actual_rows: list[tuple], expected_rows: list[tuple]) -> None:
    for actual, expected in zip(sort_rows(actual_rows), sort_rows(expected_rows)):
        assert len(actual) == len(expected) and all(
            map(_values_equal, actual, expected)
        ), f"{actual} is not {expected}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that the schema and rows match the DuckDB result, and return the row count."""
    reference = _run_sql(data_dir, sql)
    actual = df.schema.simpleString()
    expected = from_arrow_schema(reference.schema).simpleString()
    assert actual == expected, f"{actual} is not {expected}"
    assert_same_rows(rows(df), _to_sorted_tuples(reference))
    return reference.num_rows


def assert_matches_reference_sql(job_name: str, df: DataFrame, data_dir: str) -> int:
    """Assert that a job's result matches its reference SQL, and return the row count."""
    statement_name, *ignored_columns = PARTIAL_SQL_REFERENCES.get(job_name, [job_name])
    return assert_matches_sql(
        df.drop(*ignored_columns), data_dir, load_sql_statement(statement_name)
    )


def list_data_files(output_dir: str, table_name: str) -> set[str]:
    """Return the relative paths of a table's data files. Each write generates new file names."""
    table_dir = Path(output_dir) / f"{table_name}.parquet"
    return {
        str(path.relative_to(table_dir)) for path in table_dir.rglob("part-*.parquet")
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including the details of each scan."""
    return df.sparkSession.sql("EXPLAIN FORMATTED FROM {result}", result=df).first()[0]
