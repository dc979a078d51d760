"""Data quality checks, deduplication and compaction for the violation store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from pacegate.functions.times import utc_date
from pacegate.records.entries import (
    AVERAGE,
    FACT_COLUMNS,
    INSTANTANEOUS,
    RECORD_KEY,
    daily_records,
    explode_entries,
    select_non_null_entries,
    entry_count,
    recording_field,
)
from pacegate.road.cameras import with_camera


def deduplicate_violations(documents: DataFrame) -> DataFrame:
    """Deduplicate violations, keeping the smallest id and counting occurrences in ``copies``."""
    grouped_entries = explode_entries(documents).groupBy(*RECORD_KEY, *FACT_COLUMNS)
    return grouped_entries.agg(
        F.min("violation_id").alias("violation_id"),
        F.max("speed_limit").alias("speed_limit"),
        count("*").alias("copies"),
    )


def compact(documents: DataFrame) -> DataFrame:
    """Return one record per plate and date, with deduplicated violations and compaction counts."""
    records = daily_records(
        deduplicate_violations(documents),
        count("*").alias("n_violations"),
        F.sum(col("copies") - 1).alias("n_removed"),
    )
    document_counts = documents.groupBy(*RECORD_KEY).agg(
        count("*").alias("n_documents")
    )
    return records.join(document_counts, RECORD_KEY)


def _count_failures(df: DataFrame, **checks: Column) -> DataFrame:
    counts = df.agg(
        *[coalesce(expr, lit(0)).alias(name) for name, expr in checks.items()]
    )
    return counts.unpivot([], list(checks), "check_name", "n_failed")


def audit(documents: DataFrame, cameras: DataFrame) -> DataFrame:
    """Count the documents or entries that fail each data quality check."""
    occurrences = col("count")

    def matches_violation_date(timestamp_column: str) -> Column:
        return utc_date(timestamp_column).eqNullSafe(col("violation_date"))

    def count_entries_where(condition: Column) -> Column:
        return F.sum(when(condition, occurrences))

    record_counts = documents.groupBy(*RECORD_KEY).agg(
        count("*").alias("count"), count_if(entry_count() == 0).alias("n_empty")
    )
    id_counts = (
        select_non_null_entries(documents, "violation_id")
        .groupBy("violation_id")
        .count()
    )
    violation_counts = (
        explode_entries(documents).groupBy(*RECORD_KEY, *FACT_COLUMNS).count()
    )
    violations_with_limits = with_camera(
        violation_counts.withColumn("camera_id", recording_field("camera_id")),
        cameras,
        "speed_limit",
        how="left",
    )
    is_known_type = coalesce(
        col("violation_type").isin(INSTANTANEOUS, AVERAGE), lit(False)
    )
    entry_failures = _count_failures(
        violations_with_limits,
        repeated_violation=F.sum(occurrences - 1),
        bad_type=count_entries_where(~is_known_type),
        wrong_date=count_entries_where(
            ~(
                matches_violation_date("timestamp_start")
                | matches_violation_date("timestamp_end")
            )
        ),
        unknown_camera=count_entries_where(col("speed_limit").isNull()),
        not_above_limit=count_entries_where(
            col("measured_speed") <= col("speed_limit")
        ),
    )
    return (
        _count_failures(
            record_counts,
            repeated_record=F.sum(occurrences - 1),
            empty_record=F.sum("n_empty"),
        )
        .union(_count_failures(id_counts, repeated_id=F.sum(occurrences - 1)))
        .union(entry_failures)
    )
