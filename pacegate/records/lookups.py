"""Violation store lookups. Document filters are applied before entries are exploded."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    col,
    collect_set,
    count_if,
    desc,
    row_number,
    struct,
    transform,
    when,
)

from pacegate.functions.speeds import finite
from pacegate.functions.times import utc_hour
from pacegate.records.documents import StoredDocuments
from pacegate.records.entries import (
    ENTRY_COLUMNS,
    RECORD_KEY,
    choose_by_violation_type,
    parse_date_from_id,
    explode_entries,
    entry_count,
)
from pacegate.road.cameras import with_both_cameras
from pacegate.sources.schemas import documents_with


def find_entries_by_date_range(
    documents: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return entries with a violation date from ``start_date`` to ``end_date``, inclusive."""
    in_range = documents.filter(col("violation_date").between(start_date, end_date))
    return explode_entries(in_range).select(*ENTRY_COLUMNS)


def in_hour(documents: DataFrame, hour: int | None) -> DataFrame:
    """Return entries that start in the given UTC hour, or all entries if ``hour`` is None."""
    if hour is not None and hour not in range(24):
        raise ValueError(f"{hour!r} is not an hour from 0 to 23")
    entries = explode_entries(documents).select(*ENTRY_COLUMNS)
    return (
        entries if hour is None else entries.filter(utc_hour("timestamp_start") == hour)
    )


def find_entries_by_camera(documents: DataFrame, camera_id: int) -> DataFrame:
    """Return entries that start or end at the given camera, with a ``camera_role`` column."""
    is_start = col("camera_id_start") == camera_id
    is_end = col("camera_id_end") == camera_id
    role = when(is_start & is_end, "both").when(is_start, "start").otherwise("end")
    return (
        explode_entries(documents)
        .filter(is_start | is_end)
        .select(*ENTRY_COLUMNS, role.alias("camera_role"))
    )


def find_documents_by_violation_id(
    store: StoredDocuments, violation_id: str
) -> DataFrame:
    """Return documents containing ``violation_id``, reading only the id field of each entry.

    Ids generated by pacegate encode their date, which limits the scan to that partition.
    """
    violation_date = parse_date_from_id(violation_id)
    documents = store.documents(
        violation_date and [violation_date], documents_with("violation_id")
    )
    return documents.filter(array_contains("violations.violation_id", violation_id))


def find_entries_by_id(store: StoredDocuments, violation_id: str) -> DataFrame:
    """Return all entries with the given id. Id uniqueness is not enforced.

    Full entries are read only for the dates and plate range in which the id was found.
    """
    scan_bounds = collect_set("violation_date"), F.min("car_plate"), F.max("car_plate")
    dates, *plate_range = (
        find_documents_by_violation_id(store, violation_id).agg(*scan_bounds).first()
    )
    candidates = store.documents(dates).filter(col("car_plate").between(*plate_range))
    return (
        explode_entries(candidates)
        .filter(col("violation_id") == violation_id)
        .select(*ENTRY_COLUMNS)
    )


def find_entries_by_plate(documents: DataFrame, plate: str) -> DataFrame:
    """Return all entries for the given plate."""
    return explode_entries(documents.filter(col("car_plate") == plate)).select(
        *ENTRY_COLUMNS
    )


def get_latest_records(documents: DataFrame) -> DataFrame:
    """Summarize each plate's most recent day with violations."""
    daily_summaries = (
        documents.withColumn("n_entries", entry_count())
        .groupBy(*RECORD_KEY)
        .agg(
            count_if(col("n_entries") > 0).alias("n_documents"),
            F.sum("n_entries").alias("n_violations"),
            F.max(array_max("violations.timestamp_start")).alias("last_start"),
            F.max(array_max(transform("violations.measured_speed", finite))).alias(
                "max_speed"
            ),
        )
        .filter(col("n_violations") > 0)
    )
    summary = struct(
        "violation_date", "n_documents", "n_violations", "last_start", "max_speed"
    )
    return (
        daily_summaries.groupBy("car_plate")
        .agg(F.max(summary).alias("day"))
        .select("car_plate", "day.*")
    )


def get_top_speeds(documents: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` fastest entries per date. Spark limits each partition before the shuffle."""
    speed_window = Window.partitionBy("violation_date").orderBy(
        desc("measured_speed"), "doc_id", "entry_no"
    )
    return (
        explode_entries(documents)
        .filter(col("measured_speed").isNotNull())
        .withColumn("speed_rank", row_number().over(speed_window))
        .filter(col("speed_rank") <= top_n)
    )


def with_camera_details(documents: DataFrame, cameras: DataFrame) -> DataFrame:
    """Enrich each entry with its camera locations and excess speed over the current limit."""
    camera_columns = ["latitude", "longitude", "position_km", "speed_limit"]
    speed_limit = choose_by_violation_type("start_speed_limit", "end_speed_limit")
    return with_both_cameras(
        explode_entries(documents), cameras, *camera_columns, how="left"
    ).select(
        "doc_id",
        "entry_no",
        "car_plate",
        "violation_type",
        "camera_id_start",
        "camera_id_end",
        "start_latitude",
        "start_longitude",
        "end_latitude",
        "end_longitude",
        (col("end_position_km") - col("start_position_km")).alias("length_km"),
        speed_limit.alias("speed_limit"),
        "measured_speed",
        (col("measured_speed") - speed_limit).alias("excess_speed"),
    )
