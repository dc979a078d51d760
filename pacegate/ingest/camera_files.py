"""Ingest camera CSV exports, whose column order and padding may differ from file to file.

Spark's CSV reader applies one schema to all files, so lines are split here and matched to the
header of their own file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    concat,
    count,
    length,
    lit,
    min_by,
    nullif,
    nullifzero,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    trim,
    try_element_at,
    when,
)

from pacegate.functions.parsing import (
    decimal_number,
    file_time,
    evaluate_once,
    whole_number,
)
from pacegate.operators.joins import broadcast_or_salted_lookup
from pacegate.storage.files import checkpoint
from pacegate.storage.tables import OutputFolder

# Expected columns of an export.
COLUMNS = [
    "event_id",
    "batch_id",
    "car_plate",
    "camera_id",
    "timestamp",
    "speed_reading",
]

# The file name identifies the feed, as in camera_event_A_00001.csv.
_FEED_FILENAME_PATTERN = r"camera_event_([ABC])[^/]*$"

_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_DELIMITED_FIELD_PATTERN = rf"({_QUOTED_FIELD_PATTERN}|[^,]*+),"


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unquoted).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, which may be enclosed in double quotes."""
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_DELIMITED_FIELD_PATTERN)
    )
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header line ID, line and field counts, and column positions (or null)."""
    headers = lines.groupBy("file_name").agg(
        F.min("line_id").alias("header_id"),
        min_by("line_text", "line_id").alias("header"),
        count("*").alias("n_lines"),
    )
    column_names = transform(split_fields(col("header")), lambda name: trim(name))
    positions = [
        nullifzero(array_position("names", column)).cast("int").alias(f"{column}_place")
        for column in COLUMNS
    ]
    return headers.withColumn("names", column_names).select(
        "file_name",
        "header_id",
        "n_lines",
        array_size("names").alias("width"),
        *positions,
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse non-header lines into typed fields, with a rejection ``reason`` for invalid lines."""

    def get_field(column: str) -> Column:
        return nullif(try_element_at("fields", col(f"{column}_place")), lit(""))

    passage_columns = {
        "event_id": get_field("event_id"),
        "batch_id": whole_number(get_field("batch_id")),
        "car_plate": get_field("car_plate"),
        "camera_id": whole_number(get_field("camera_id")),
        "passed_at": file_time(get_field("timestamp")),
        "speed_reading": decimal_number(get_field("speed_reading")),
    }
    reason = (
        when(~array_size("fields").eqNullSafe(col("width")), "wrong number of fields")
        .when(col("batch_id").isNull(), "invalid batch_id")
        .when(col("passed_at").isNull(), "invalid timestamp")
    )
    return (
        broadcast_or_salted_lookup(
            lines, checkpoint(_parse_headers(lines)), ["file_name"], "inner", "n_lines"
        )
        .filter(col("line_id") != col("header_id"))
        .withColumn("fields", split_fields(col("line_text")))
        .select("*", evaluate_once(**passage_columns))
        .select(*lines.columns, *passage_columns, reason.alias("reason"))
    )


def store_passages(lines: DataFrame, output: OutputFolder) -> DataFrame:
    """Write valid lines to ``passages`` and the rest to ``rejected_lines``; return the passages.

    ``producer_id`` is the feed extracted from the file name, or empty if there is no match.
    """
    parsed = parse_lines(lines)
    is_valid = col("reason").isNull()
    output.save(
        "rejected_lines", parsed.filter(~is_valid).select(*lines.columns, "reason")
    )
    passages = parsed.filter(is_valid).drop("line_id", "line_text", "reason")
    feed = regexp_extract("file_name", _FEED_FILENAME_PATTERN, 1)
    return output.save("passages", passages.withColumn("producer_id", feed))
