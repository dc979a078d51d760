"""Conversions between flat violation rows and nested daily documents.

An *entry* is a non-null element of a document's ``violations`` array.
"""

import re
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    lit,
    posexplode,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    unix_micros,
    when,
    xxhash64,
)

from pacegate.functions.speeds import finite
from pacegate.road.cameras import with_camera

INSTANTANEOUS = "instantaneous"
AVERAGE = "average"

RECORD_KEY = ["car_plate", "violation_date"]

# Entries in a record that match on these fields are duplicates, regardless of their ids.
FACT_COLUMNS = [
    "violation_type",
    "camera_id_start",
    "camera_id_end",
    "timestamp_start",
    "timestamp_end",
    "measured_speed",
]

# Sort order of entries within a record.
TIME_ORDER = [
    "timestamp_start",
    "timestamp_end",
    "camera_id_start",
    "camera_id_end",
    "measured_speed",
    "violation_type",
]

ENTRY_COLUMNS = ["doc_id", "entry_no", *RECORD_KEY, "violation_id", *FACT_COLUMNS]
VIOLATION_COLUMNS = ["violation_id", *RECORD_KEY, *FACT_COLUMNS, "speed_limit"]

# Fields that determine which camera recorded a violation.
CAMERA_FIELDS = ["violation_type", "camera_id_start", "camera_id_end"]


def _flatten_documents(documents: DataFrame, entry_array: Column) -> DataFrame:
    document_columns = [name for name in documents.columns if name != "violations"]
    entries = (
        documents.select(
            *document_columns, posexplode(entry_array).alias("index", "entry")
        )
        .filter(col("entry").isNotNull())
        .select(*document_columns, (col("index") + 1).alias("entry_no"), "entry.*")
    )
    if "measured_speed" in entries.columns:
        return entries.withColumn("measured_speed", finite("measured_speed"))
    return entries


def explode_entries(documents: DataFrame) -> DataFrame:
    """Return one row per entry, with its 1-based ``entry_no`` and its document's other columns."""
    return _flatten_documents(documents, col("violations"))


def select_entry_fields(documents: DataFrame, *fields: str) -> DataFrame:
    """Explode the given entry fields, zipping them so the Parquet scan can prune the rest.

    A null element appears as an all-null entry, so callers must filter on a non-null field.
    """
    zipped = arrays_zip(*[col(f"violations.{field}").alias(field) for field in fields])
    return _flatten_documents(documents, zipped)


def select_non_null_entries(documents: DataFrame, *fields: str) -> DataFrame:
    """Return the entries where all ``fields`` are non-null, reading no other entry fields."""
    return select_entry_fields(documents, *fields).dropna(subset=fields)


def select_camera_entries(
    documents: DataFrame, cameras: DataFrame, *fields: str
) -> DataFrame:
    """Like ``select_non_null_entries``, for entries whose recording ``camera_id`` is known."""
    entries = select_entry_fields(documents, *CAMERA_FIELDS, *fields)
    entries = entries.withColumn("camera_id", recording_field("camera_id"))
    return with_camera(entries.dropna(subset=["camera_id", *fields]), cameras)


def choose_by_violation_type(start_col: Column | str, end_col: Column | str) -> Column:
    """Return ``start_col`` for instantaneous violations and ``end_col`` for all others."""
    start, end = (
        col(value) if isinstance(value, str) else value
        for value in (start_col, end_col)
    )
    return when(col("violation_type") == INSTANTANEOUS, start).otherwise(end)


def recording_field(field: str) -> Column:
    """Return the ``camera_id`` or ``timestamp`` at which a violation was recorded."""
    return choose_by_violation_type(f"{field}_start", f"{field}_end")


def entry_count() -> Column:
    """Count the entries in a document."""
    return coalesce(array_size(array_compact("violations")), lit(0)).cast("bigint")


def type_count(violation_type: str) -> Column:
    """Count a document's entries of the given type. Returns null if ``violations`` is null."""
    return array_size(
        F.filter(
            "violations.violation_type", lambda entry_type: entry_type == violation_type
        )
    )


def with_violation_id(violations: DataFrame) -> DataFrame:
    """Add a deterministic, content-based id that is stable across replays.

    The id is prefixed with the violation date so that lookups know which partition to read.
    """
    natural_key = struct(
        *RECORD_KEY,
        *CAMERA_FIELDS,
        unix_micros("timestamp_start").alias("start"),
        unix_micros("timestamp_end").alias("end"),
        "measured_speed",
    )
    digest = sha2(to_json(natural_key), 256).substr(1, 32)
    return violations.withColumn(
        "violation_id", concat_ws(".", "violation_date", digest)
    )


def parse_date_from_id(violation_id: str) -> date | None:
    """Parse the date from an id generated by ``with_violation_id``; return None for other ids."""
    id_match = re.fullmatch(r"(\d{4}-\d\d-\d\d)\.[0-9a-f]{32}", violation_id)
    try:
        return id_match and date.fromisoformat(id_match[1])
    except ValueError:
        return None


def daily_records(violations: DataFrame, *aggregates: Column) -> DataFrame:
    """Group deduplicated violations into one document per plate and date, sorted by time."""

    def reorder_fields(entry: Column) -> Column:
        fields = ["violation_id", *FACT_COLUMNS, "speed_limit"]
        return struct(*[entry[field].alias(field) for field in fields])

    sorted_entries = sort_array(
        collect_list(struct(*TIME_ORDER, "violation_id", "speed_limit"))
    )
    return (
        violations.groupBy(*RECORD_KEY)
        .agg(transform(sorted_entries, reorder_fields).alias("violations"), *aggregates)
        .withColumn("doc_id", xxhash64(*RECORD_KEY))
    )


def drop_entry_fields(*fields: str) -> Column:
    """Return the ``violations`` array with the given fields dropped from each entry."""
    return transform("violations", lambda entry: entry.dropFields(*fields)).alias(
        "violations"
    )
