"""Test the violation store's writes, preservation of unaffected data and crash recovery."""

from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col, date_add, lit

from pacegate.detection.queries import backfill_daily_records
from pacegate.records import lookups, queries
from pacegate.records.entries import entry_count
from pacegate.records.store import ViolationStore
from pacegate.sources import schemas
from pacegate.sources.dataset import Dataset
from pacegate.storage import files
from pacegate.storage.tables import OutputFolder, Table
from pacegate.streaming.queries import stream_upsert_daily_records
from tests.builders import (
    CAMERAS,
    DAY,
    build_arrow_table,
    at,
    entry,
    frame,
    run,
    violations,
    write_tables,
)
from tests.results import list_data_files, get_physical_plan, rows, values

NEXT_DAY = DAY + timedelta(days=1)


@pytest.fixture
def store(spark, output):
    return ViolationStore(OutputFolder(spark, output))


def get_entry_counts(store):
    return rows(
        store.documents().select(
            "car_plate", "violation_date", entry_count().alias("n")
        )
    )


def list_partition_files(output, day):
    return {
        file for file in list_data_files(output, "violation_docs") if str(day) in file
    }


def test_merge_upserts_in_time_order_and_rewrites_only_affected_partitions(
    spark, store, output
):
    first_batch = violations(
        spark, ("P", at("09:00")), ("Q", at("09:00")), ("P", at("09:00", 1))
    )
    assert store.merge(first_batch) == 3
    next_day_files = list_partition_files(output, NEXT_DAY)

    second_batch = violations(
        spark, ("P", at("08:00")), ("R", at("08:00")), ("P", at("09:00", 1))
    )
    assert store.merge(second_batch) == 2

    assert get_entry_counts(store) == [
        ("P", DAY, 2),
        ("P", NEXT_DAY, 1),
        ("Q", DAY, 1),
        ("R", DAY, 1),
    ]
    start_times = values(
        store.documents([DAY]).filter("car_plate = 'P'"), "violations.timestamp_start"
    )
    assert start_times == [[at("08:00"), at("09:00")]]
    assert next_day_files and list_partition_files(output, NEXT_DAY) == next_day_files


def test_pending_violations_are_merged_on_read(spark, store, output):
    store.merge(
        violations(spark, ("P", at("09:00")), ("Q", at("09:00")), ("S", at("09:00", 2)))
    )
    files_before = list_data_files(output, "violation_docs")
    expected = [
        ("P", DAY, 2),
        ("P", NEXT_DAY, 1),
        ("Q", DAY, 1),
        ("S", at("09:00", 2).date(), 1),
    ]

    for _ in range(2):
        store.add(
            violations(
                spark, ("P", at("08:00")), ("Q", at("09:00")), ("P", at("08:00", 1))
            )
        )
    assert list_data_files(output, "violation_docs") == files_before
    assert get_entry_counts(store) == rows(store.record_sizes("n")) == expected
    merged_rows = rows(Dataset(spark, output).documents)
    hour_violations = queries.violations_for_hour(spark, output, day=str(DAY), hour=8)
    assert rows(hour_violations, "car_plate", "entry_no") == [("P", 1)]

    store.fold()
    assert rows(store.table.read()) == merged_rows and store.pending.read().isEmpty()


def test_interrupted_merge_of_pending_violations_creates_no_duplicates(
    spark, store, output, monkeypatch
):
    store.add(violations(spark, ("P", at("08:00"))))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        patch.setattr(Table, "clear", MagicMock(side_effect=OSError("crash")))
        store.fold()
    assert get_entry_counts(store) == [("P", DAY, 1)]
    store.fold()
    assert get_entry_counts(store) == [("P", DAY, 1)]


WRITERS = [
    stream_upsert_daily_records,
    backfill_daily_records,
    queries.expire_old_records,
]


@pytest.mark.parametrize("layout", ["file", "flat folder"])
def test_unpartitioned_store_rejects_writes_until_compacted(spark, tmp_path, layout):
    old_day = date(2023, 1, 1)
    expired_day = date(2015, 1, 1)
    documents = [
        (i, "OLD", day, [entry("v", at("08:00"))])
        for i, day in enumerate([old_day, expired_day])
    ]
    data_dir = write_tables(
        tmp_path, cameras=CAMERAS, passages=run("NEW", at("08:00"), 111.0, 80.0, 80.0)
    )
    if layout == "file":
        pq.write_table(
            build_arrow_table(schemas.VIOLATION_DOCS_SCHEMA, documents),
            tmp_path / "violation_docs.parquet",
        )
    else:
        write_tables(tmp_path, violation_docs=documents)

    def read_stored_keys():
        return rows(
            spark.read.parquet(f"{data_dir}/violation_docs.parquet"),
            "car_plate",
            "violation_date",
        )

    for job in WRITERS:
        with pytest.raises(ValueError, match="has no partitions"):
            job(spark, data_dir, output=data_dir)
    assert read_stored_keys() == [("OLD", expired_day), ("OLD", old_day)]

    queries.compact_daily_records(spark, data_dir, output=data_dir)
    assert values(
        stream_upsert_daily_records(spark, data_dir, output=data_dir), "n_added"
    ) == [0, 0, 1]
    backfill_daily_records(spark, data_dir, output=data_dir)
    assert read_stored_keys() == [("NEW", DAY), ("OLD", expired_day), ("OLD", old_day)]
    queries.expire_old_records(spark, data_dir, output=data_dir)
    assert read_stored_keys() == [("NEW", DAY), ("OLD", old_day)]


def test_failed_replace_preserves_existing_table(spark, output):
    table = OutputFolder(spark, output).table("numbers", "id BIGINT")
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(20).filter(assert_true(col("id") != 19, "disk full").isNull())
        )
    assert values(table.read(), "id") == [0, 1, 2]
    table.replace(table.read().filter("id > 0"))
    assert values(table.read(), "id") == [1, 2]


def test_lookup_by_id_scans_ids_in_single_date_partition(spark, store, output):
    store.merge(
        violations(
            spark, *[(plate, at("08:00", day)) for plate in "PQ" for day in (0, 1)]
        )
    )
    target_id = values(store.violations().filter("car_plate = 'Q'"), "violation_id")[1]

    matching_docs = lookups.find_documents_by_violation_id(store, target_id)
    assert "violations:array<struct<violation_id:string>>" in get_physical_plan(
        matching_docs
    )
    result = queries.violation_by_id(spark, output, violation_id=target_id)
    assert rows(result, "car_plate", "violation_date") == [("Q", NEXT_DAY)]
    assert all(
        str(NEXT_DAY) in file
        for file in matching_docs.inputFiles() + result.inputFiles()
    )
    assert "GreaterThanOrEqual(car_plate,Q)" in get_physical_plan(result)
    for unknown_id in (
        "other",
        target_id.replace("-02-", "-13-"),
        target_id.replace("2024", "2020", 1),
    ):
        assert (
            rows(queries.violation_by_id(spark, output, violation_id=unknown_id)) == []
        )


def test_merge_skips_duplicate_violation_with_different_id(spark, store, output):
    documents = [(1, "P", DAY, [entry("older id", at("08:00"))])]
    store.start_from(frame(spark, schemas.VIOLATION_DOCS_SCHEMA, documents))
    files_before = list_data_files(output, "violation_docs")

    assert store.merge(violations(spark, ("P", at("08:00")))) == 0
    assert list_data_files(output, "violation_docs") == files_before


def test_existing_store_is_not_reinitialised(spark, store, odd):
    store.merge(violations(spark, ("P", at("08:00"))))
    store.start_from(Dataset(spark, odd).documents)
    assert get_entry_counts(store) == [("P", DAY, 1)]


def test_failed_initialisation_leaves_no_partial_store(spark, store, odd):
    documents = Dataset(spark, odd).documents
    with pytest.raises(Exception, match="disk full"):
        store.start_from(
            documents.filter(assert_true(col("doc_id") != 9, "disk full").isNull())
        )
    assert not store.table.exists()
    store.start_from(documents)
    assert store.documents().count() == documents.count()


def test_crash_during_partition_overwrite_loses_no_data(
    spark, store, output, monkeypatch
):
    store.merge(violations(spark, ("P", at("08:00")), ("Q", at("08:00"))))
    original_save = Table._save

    def fail_after_partial_write(table, df, *args):
        if table != store.table:
            return original_save(table, df, *args)
        original_save(table, df.filter("car_plate = 'P'"), *args)
        raise OSError("crash")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        patch.setattr(Table, "_save", fail_after_partial_write)
        store.merge(violations(spark, ("P", at("09:00"))))

    assert get_entry_counts(ViolationStore(OutputFolder(spark, output))) == [
        ("P", DAY, 2),
        ("Q", DAY, 1),
    ]


def test_expiry_deletes_only_expired_documents_from_disk(
    spark, tmp_path, output, caplog
):
    caplog.set_level("INFO", "pacegate")
    last_expired_day = date(2019, 3, 13)
    first_retained_day = date(2019, 3, 14)
    recent_entries = [entry("a", at("08:00"))]
    documents = [
        (1, "EXPIRED", last_expired_day, recent_entries),
        (2, "KEPT", first_retained_day, None),
    ]
    data_dir = write_tables(tmp_path, violation_docs=documents)

    def expire_and_get_retained_ids(run_date):
        result = queries.expire_old_records(
            spark, data_dir, output=output, run_date=run_date
        )
        return values(result, "doc_id")

    assert expire_and_get_retained_ids("2024-03-10") == [1, 2]
    retained_files = list_partition_files(output, first_retained_day)
    assert expire_and_get_retained_ids("2024-03-11") == [2]
    assert "Removed 1 documents" in caplog.messages[-1]
    assert list_partition_files(output, first_retained_day) == retained_files
    on_disk = spark.read.option("recursiveFileLookup", "true").parquet(output)
    assert values(on_disk, "car_plate") == ["KEPT"]
    assert expire_and_get_retained_ids("2024-03-11") == [2]
    assert "Removed 0 documents" in caplog.messages[-1]


def test_expiry_leaves_no_stale_copies_from_earlier_merges(spark, store, output):
    store.merge(violations(spark, ("EXPIRED", at("08:00"))))
    store.merge(violations(spark, ("EXPIRED", at("09:00"))))
    store.add(violations(spark, ("EXPIRED", at("10:00"))))
    assert store.expire(NEXT_DAY, retention_days=1) == 1
    on_disk = spark.read.option("recursiveFileLookup", "true").parquet(output)
    assert "EXPIRED" not in values(on_disk, "car_plate")


def test_in_place_compaction_is_idempotent(spark, odd, output):
    columns = ["car_plate", "violation_date", "violations"]
    compacted = rows(queries.compact_daily_records(spark, odd, output=output), *columns)
    assert (
        rows(queries.compact_daily_records(spark, output, output=output), *columns)
        == compacted
    )

    write_tables(Path(output), cameras=CAMERAS)
    failures = dict(rows(queries.audit_violation_store(spark, output)))
    repaired_checks = ["repeated_record", "empty_record", "repeated_violation"]
    assert [failures[check] for check in repaired_checks] == [0, 0, 0]


def test_backfill_overwrites_only_rebuilt_partitions(spark, store, tmp_path, output):
    store.merge(
        violations(spark, ("STALE", at("08:00")), ("OTHER DAY", at("08:00", 1)))
    )
    passages = run("REBUILT", at("08:00"), 111.0, 100.0, 80.0)
    data_dir = write_tables(tmp_path, cameras=CAMERAS, passages=passages)
    for _ in range(2):
        backfill_daily_records(spark, data_dir, output=output)
        assert get_entry_counts(store) == [
            ("OTHER DAY", NEXT_DAY, 1),
            ("REBUILT", DAY, 1),
        ]


def test_lookup_by_day_prunes_partitions(spark, store, output):
    store.merge(
        violations(spark, ("P", at("18:00")), ("P", at("19:00")), ("P", at("18:00", 1)))
    )
    day_violations = queries.violations_for_hour(spark, output, day=str(DAY), hour=None)
    assert values(day_violations, "timestamp_start") == [at("18:00"), at("19:00")]
    assert [str(DAY) in file for file in day_violations.inputFiles()] == [True]
    range_violations = queries.violations_in_date_range(
        spark, output, last_day=str(DAY)
    )
    assert (
        f"<= {DAY})]"
        in get_physical_plan(range_violations)
        .split("PartitionFilters:")[1]
        .splitlines()[0]
    )


def test_latest_record_per_vehicle_filters_by_plate(spark, odd):
    latest_records = rows(queries.latest_record_per_vehicle(spark, odd))
    assert (
        rows(queries.latest_record_per_vehicle(spark, odd, plate=latest_records[0][0]))
        == latest_records[:1]
    )


@pytest.mark.parametrize(
    "options", [{"day": "31/01/2024"}, {"day": "2024-02-30"}, {"hour": 24}]
)
def test_lookup_rejects_invalid_day_or_hour(spark, odd, options):
    with pytest.raises(ValueError):
        queries.violations_for_hour(spark, odd, **options)


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, output):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16KB")
    day = date_add(lit(DAY), (col("id") == 0).cast("int"))
    table = OutputFolder(spark, output).table("busy", "id BIGINT, day DATE", "day")
    replace(table, spark=session).replace(
        session.range(0, 50_000, 1, 8).withColumn("day", day)
    )
    assert (
        len([file for file in list_data_files(output, "busy") if str(DAY) in file]) >= 4
    )


def session_without_checkpoints(master, configured_dir):
    session = MagicMock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = configured_dir
    return session


def test_cluster_requires_shared_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.create_scratch_folder(session_without_checkpoints("yarn", None))

    session = session_without_checkpoints("yarn", "hdfs:///shared")
    files.create_scratch_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")
