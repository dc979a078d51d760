"""Merge-on-read access to the violation store's daily records and pending violations.

A micro-batch appends its violations to a pending table instead of rewriting the daily records.
Readers merge the pending rows into the records until the store compacts them.
"""

from collections.abc import Collection
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    input_file_name,
    regexp_extract,
    struct,
)
from pyspark.sql.types import StructType

from pacegate.operators.joins import broadcast_if_small
from pacegate.records.entries import (
    FACT_COLUMNS,
    RECORD_KEY,
    VIOLATION_COLUMNS,
    daily_records,
    explode_entries,
)
from pacegate.sources import schemas
from pacegate.storage import files
from pacegate.storage.tables import OutputFolder


def _violation_key(table_alias: str) -> Column:
    """Build a violation's deduplication key. Using a struct makes the comparison null-safe."""
    return struct(*[f"{table_alias}.{name}" for name in RECORD_KEY + FACT_COLUMNS])


def _distinct_record_keys(violations: DataFrame) -> DataFrame:
    return broadcast_if_small(violations.select(*RECORD_KEY).distinct())


def find_new_violations(violations: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the violations not yet in ``documents``, exploding only records with matching keys."""
    matching_documents = documents.join(
        _distinct_record_keys(violations), RECORD_KEY, "left_semi"
    )
    incoming = violations.alias("offered")
    existing = explode_entries(matching_documents).alias("known")
    return incoming.join(
        existing, _violation_key("offered") == _violation_key("known"), "left_anti"
    )


def merge_new_violations(documents: DataFrame, new_violations: DataFrame) -> DataFrame:
    """Merge new violations into the documents, rebuilding only the affected records."""
    affected_keys = _distinct_record_keys(new_violations)
    existing = explode_entries(
        documents.join(affected_keys, RECORD_KEY, "left_semi")
    ).select(*VIOLATION_COLUMNS)
    unchanged = documents.join(affected_keys, RECORD_KEY, "left_anti")
    return unchanged.unionByName(
        daily_records(existing.unionByName(new_violations))
    ).select(*documents.columns)


class StoredDocuments:
    """A merged view of a folder's ``violation_docs`` and ``pending_violations`` tables."""

    def __init__(self, folder: OutputFolder) -> None:
        self.spark = folder.spark
        table_layout = "violation_date", ["car_plate"]
        self.table = folder.table(
            "violation_docs", schemas.VIOLATION_DOCS_SCHEMA, *table_layout
        )
        self.pending = folder.table(
            "pending_violations", schemas.VIOLATIONS_SCHEMA, *table_layout
        )

    def pending_violations(self, dates: Collection[date] | None = None) -> DataFrame:
        """Return pending violations, deduplicated in case a batch was written more than once."""
        aggregates = [
            F.min(name).alias(name) for name in ("violation_id", "speed_limit")
        ]
        return (
            self.pending.read(dates)
            .groupBy(*RECORD_KEY, *FACT_COLUMNS)
            .agg(*aggregates)
        )

    def documents(
        self,
        dates: Collection[date] | None = None,
        schema: str = schemas.VIOLATION_DOCS_SCHEMA,
    ) -> DataFrame:
        """Read documents with the entry fields in ``schema``, optionally filtered by date."""
        # List pending rows first: a concurrent compaction may fail the read but cannot hide rows.
        pending_dates = [
            day for day in self.pending.dates() if dates is None or day in dates
        ]
        if not pending_dates:
            return self._settled(dates, schema)
        pending = self.pending_violations(pending_dates)
        compacted = self._settled(dates, schema)
        base_records = self._settled(pending_dates, schemas.VIOLATION_DOCS_SCHEMA)
        merged = merge_new_violations(
            base_records, find_new_violations(pending, base_records)
        )
        return compacted.filter(~col("violation_date").isin(pending_dates)).union(
            merged.to(compacted.schema)
        )

    def changes(self, cursor: datetime) -> DataFrame:
        """Stream the plates and dates from the store's existing and new files.

        Records known to have no violation starting after ``cursor`` are excluded.
        """
        # Spark puts the partition column last, even if the first partition is only created later.
        fields = StructType.fromDDL(schemas.documents_with("timestamp_start"))
        schema = StructType(
            sorted(fields, key=lambda field: field.name == "violation_date")
        )
        path = self.table.path
        if files.is_file(self.spark, path):
            # A streaming file source accepts a directory or a glob, but not a single file.
            path = path.removesuffix(".parquet") + "[.]parquet"
        is_recent = array_max("violations.timestamp_start") > cursor
        record_keys = self._follow(path, schema).filter(is_recent).select(*RECORD_KEY)

        # A glob works even before any file matches, but does not expose the partition column.
        pending = self._follow(
            f"{self.pending.path}/violation_date=*", "car_plate STRING"
        )
        partition_date = regexp_extract(
            input_file_name(), r"violation_date=([^/]+)/[^/]+$", 1
        )
        return record_keys.union(
            pending.select("car_plate", partition_date.cast("date"))
        )

    def _follow(self, path: str, schema: StructType | str) -> DataFrame:
        # A file replaced before it is read is safe to skip: its rows arrive in the replacement.
        return (
            self.spark.readStream.schema(schema)
            .option("ignoreMissingFiles", True)
            .parquet(path)
        )

    def _settled(self, dates: Collection[date] | None, schema: str) -> DataFrame:
        """Read compacted documents, listing only the requested date partitions if they exist."""
        table = replace(self.table, schema=schema)
        if dates is None:
            return table.read()
        if table.stored_among(dates) or not table.has_loose_files():
            return table.read(dates)
        return table.read().filter(col("violation_date").isin(list(dates)))
