"""Jobs that query, audit and maintain the violation store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pacegate.functions.parsing import (
    Example,
    parse_date_parameter,
    parse_time_parameter,
)
from pacegate.records import lookups, upkeep
from pacegate.records.entries import (
    CAMERA_FIELDS,
    RECORD_KEY,
    entry_count,
    drop_entry_fields,
)
from pacegate.records.feed import FeedOutbox
from pacegate.records.store import RETENTION_DAYS, ViolationStore
from pacegate.sources.dataset import Dataset
from pacegate.sources.topics import open_topics
from pacegate.storage.files import checkpoint
from pacegate.storage.tables import OutputFolder
from pacegate.streaming.runner import run_streams


def violations_for_hour(
    spark: SparkSession,
    data_dir: str,
    *,
    day: Example[str] = "2024-01-31",
    hour: int | None = 18,
) -> DataFrame:
    """Fetch violations for a given day and hour, or for the whole day if ``hour`` is None.

    ``day`` filters on the violation date, and ``hour`` on the UTC hour of the start timestamp.
    """
    return lookups.in_hour(
        Dataset(spark, data_dir).documents_of(parse_date_parameter(day)), hour
    )


def violations_in_date_range(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: Example[str] = "2023-12-01",
    last_day: Example[str] = "2024-01-31",
) -> DataFrame:
    """Fetch violations in an inclusive date range."""
    date_range = parse_date_parameter(first_day), parse_date_parameter(last_day)
    return lookups.find_entries_by_date_range(
        Dataset(spark, data_dir).documents, *date_range
    )


def violations_at_camera(
    spark: SparkSession, data_dir: str, *, camera_id: Example[int] = 156
) -> DataFrame:
    """Find violations that start or end at the given camera."""
    return lookups.find_entries_by_camera(Dataset(spark, data_dir).documents, camera_id)


def violation_by_id(
    spark: SparkSession,
    data_dir: str,
    *,
    violation_id: Example[str] = "7c1d4e52-0b9a-4f36-8d21-6a5f3e90c4b7",
) -> DataFrame:
    """Fetch a violation by id, for example when a notice is disputed."""
    return lookups.find_entries_by_id(Dataset(spark, data_dir).store, violation_id)


def latest_record_per_vehicle(
    spark: SparkSession, data_dir: str, *, plate: str | None = None
) -> DataFrame:
    """Summarize each vehicle's most recent day with violations, optionally filtered by plate."""
    documents = Dataset(spark, data_dir).documents_with(
        "timestamp_start", "measured_speed"
    )
    if plate is not None:
        documents = documents.filter(col("car_plate") == plate)
    return lookups.get_latest_records(documents)


def top_speeds_per_day(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """List the violations with the highest speeds for each day.

    Ties are broken by ``doc_id`` and ``entry_no``, so the result is deterministic.
    """
    return lookups.get_top_speeds(Dataset(spark, data_dir).documents, top).select(
        "violation_date",
        "speed_rank",
        "doc_id",
        "entry_no",
        "car_plate",
        "violation_id",
        "violation_type",
        "timestamp_start",
        "measured_speed",
    )


def violations_with_cameras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each violation with camera locations and excess speed over the current limit."""
    dataset = Dataset(spark, data_dir)
    documents = dataset.documents_with(*CAMERA_FIELDS, "measured_speed")
    return lookups.with_camera_details(documents, dataset.cameras)


def audit_violation_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and entries that fail each data quality check.

    The checks cover duplicate and empty records, duplicate ids and violations, unknown types and
    cameras, entries stored under the wrong date, and speeds that do not exceed the limit.
    """
    dataset = Dataset(spark, data_dir)
    return upkeep.audit(dataset.documents, dataset.cameras)


def compact_daily_records(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compact the store to one record per vehicle and day, deduplicating violations.

    If ``output`` is the data folder, the store is compacted in place. This also converts a single
    file or flat folder to the partitioned layout that all other write jobs require.
    """
    store = ViolationStore(OutputFolder(spark, output))
    compacted = checkpoint(upkeep.compact(Dataset(spark, data_dir).documents))
    store.replace(compacted)
    return compacted.select(
        *RECORD_KEY,
        "n_documents",
        "n_violations",
        "n_removed",
        drop_entry_fields("speed_limit"),
    )


def expire_old_records(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_date: Example[str] = "2024-03-11",
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Delete documents past the retention period and list the remaining ones.

    If ``output`` has no store yet, it is initialized from the store in the data folder.
    """
    as_of_date = parse_date_parameter(run_date)
    store = ViolationStore(OutputFolder(spark, output))
    store.start_from(Dataset(spark, data_dir).documents)
    store.expire(as_of_date, retention_days)
    return store.documents().select(
        "doc_id", *RECORD_KEY, entry_count().alias("n_violations")
    )


def publish_violation_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    cursor: str = "2024-01-01T00:00:00",
    broker: str | None = None,
    every: float | None = None,
) -> DataFrame:
    """Publish each new or changed document that has a violation after the cursor.

    Each poll reads only the date partitions with new files since the previous poll. Messages are
    written to the output folder and relayed to ``broker`` if set. If ``every`` is set, the store
    is polled at that interval, in seconds, until the job is interrupted.
    """
    output_folder = OutputFolder(spark, output)
    outbox = FeedOutbox(output_folder)
    progress_folder = OutputFolder(spark, f"{output_folder.path}/progress/feed")
    store = Dataset(spark, data_dir).store
    sinks = {
        "outbox": outbox.sink(store, parse_time_parameter(cursor), progress_folder)
    }
    if broker:
        sinks["relay"] = outbox.relay(open_topics(spark, broker))
    run_streams(spark, sinks, progress_folder.path, every=every)
    published = outbox.table.read().drop("digest", "received_at")
    return published.withColumnRenamed("msg_id", "send_order")
