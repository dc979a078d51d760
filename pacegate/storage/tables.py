"""Parquet tables that jobs overwrite or update through Spark's writer.

Writes are idempotent, so they can be retried after a failure. Concurrent writers to the same
table are not supported.
"""

import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit
from pyspark.sql.types import StructType

from pacegate.session import overridden
from pacegate.storage import files

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Each date gets its own file anyway, so coalescing small partitions would only leave cores idle.
_MAX_PARALLELISM_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8KB"
}

_DATE_COUNT_THRESHOLD = 100
_PARALLEL_WRITES = 8


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognises as an empty relation."""
    return (
        spark.range(1)
        .select(inline(lit(None).cast(f"ARRAY<STRUCT<{schema}>>")))
        .limit(0)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def read_parquet(
    spark: SparkSession, schema: str, *paths: str, **options: str
) -> DataFrame:
    """Read Parquet with an explicit schema, using one task per core for partition discovery."""
    with overridden(
        spark, {_LISTING_PARALLELISM_KEY: spark.sparkContext.defaultParallelism}
    ):
        return spark.read.schema(schema).options(**options).parquet(*paths)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which each action deletes its shuffle files as soon as it completes."""
    return overridden(spark, {_SHUFFLE_CLEANUP_KEY: True})


def stored(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet under ``folder`` or a scratch folder, and read them back.

    Like a checkpoint, the result survives executor loss. Unlike a checkpoint, it is compressed
    and columnar, resets the optimizer's size estimates, and frees upstream shuffle files
    immediately.
    """
    spark = rows.sparkSession
    path = f"{folder or files.create_scratch_folder(spark)}/{uuid.uuid4().hex}"
    with eager_shuffle_cleanup(spark):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class Table:
    """A Parquet table with an explicit schema.

    If ``date_column`` is set, the table is partitioned by date so each date can be read or
    overwritten independently. Large partitions are split across several tasks and files, each
    sorted by ``sort_by``.
    """

    spark: SparkSession
    path: str
    schema: str
    date_column: str | None = None
    sort_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names in schema order."""
        return StructType.fromDDL(self.schema).names

    @property
    def _staged(self) -> "Table":
        return Table(self.spark, f"{self.path}.staged", self.schema)

    def exists(self) -> bool:
        """Return whether the table path exists."""
        return files.exists(self.spark, self.path)

    def dates(self) -> list[date]:
        """Return the partition dates in ascending order."""
        names = files.list_names(
            self.spark, self.path, f"{self.date_column}=????-??-??"
        )
        return sorted(date.fromisoformat(name.partition("=")[2]) for name in names)

    def stored_among(self, dates: Iterable[date]) -> list[date]:
        """Return the subset of ``dates`` that have a partition.

        For many dates, a single listing is cheaper than checking each partition path.
        """
        requested_dates = set(dates)
        if len(requested_dates) > _DATE_COUNT_THRESHOLD:
            return [day for day in self.dates() if day in requested_dates]
        return [
            day
            for day in sorted(requested_dates)
            if files.exists(self.spark, self._partition(day))
        ]

    def has_loose_files(self) -> bool:
        """Return whether the table is a single file or contains unpartitioned data files."""
        return files.is_file(self.spark, self.path) or files.has_data_files(
            self.spark, self.path
        )

    def rows_per_date(self, rows: DataFrame) -> dict[date, int]:
        """Count ``rows`` per date partition. Only one count per calendar day is collected."""
        return dict(rows.groupBy(self.date_column).count().collect())

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the whole table, or only the given dates without listing other partitions.

        A missing table or partition is treated as empty.
        """
        if dates is None:
            paths = [self.path] if self.exists() else []
            options = {}
        else:
            paths = [self._partition(day) for day in self.stored_among(dates)]
            options = {"basePath": self.path}
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        return read_parquet(self.spark, self.schema, *paths, **options).select(
            *self.columns
        )

    def create(self, rows: DataFrame) -> None:
        """Atomically create the table, which must not already exist."""
        temp_path = f"{self.path}.new"
        self._save(self._balanced(rows), temp_path, "static")
        files.move(self.spark, temp_path, self.path)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite a table whose data is no longer needed. A failure may leave it empty."""
        self._save(self._balanced(rows), self.path, "static")

    def clear(self) -> None:
        """Truncate the table."""
        self.overwrite(empty_dataframe(self.spark, self.schema))

    def replace(self, rows: DataFrame) -> None:
        """Replace the whole table with ``rows``, which may be derived from the table itself.

        If computing ``rows`` fails, the table is left unchanged.
        """
        self.recover()
        if self.exists():
            self._stage_and_apply(rows, "static")
        else:
            self.create(rows)

    def append(self, rows: DataFrame) -> None:
        """Append rows as new files. The caller must deduplicate against existing rows."""
        self.require_partitions()
        writer = self._balanced(rows).write.mode("append")
        (writer.partitionBy(self.date_column) if self.date_column else writer).parquet(
            self.path
        )

    def replace_dates(self, rows: DataFrame) -> None:
        """Overwrite only the date partitions present in ``rows``."""
        self.recover()
        self.require_partitions()
        self._save(self._balanced(rows), self.path, "dynamic")

    def clear_dates(self, dates: Iterable[date]) -> None:
        """Truncate the given date partitions. Spark can only write empty partitions individually."""
        self.require_partitions()
        empty_df = empty_dataframe(self.spark, self.schema).drop(self.date_column)

        def truncate_partition(day: date) -> None:
            empty_df.write.mode("overwrite").parquet(self._partition(day))

        with ThreadPoolExecutor(_PARALLEL_WRITES) as pool:
            list(pool.map(truncate_partition, dates))

    def revise(self, rows: DataFrame) -> None:
        """Overwrite date partitions with rows derived from the table itself.

        The rows are staged first, so a failure during the overwrite causes no data loss.
        Call ``recover`` before reading the rows to update.
        """
        self.require_partitions()
        self._stage_and_apply(rows, "dynamic")

    def recover(self) -> None:
        """Complete a write that was interrupted after being fully staged."""
        for marker in files.list_names(self.spark, self._staged.path, "_READY-*"):
            self._apply_staged(marker.removeprefix("_READY-"))

    def require_partitions(self) -> None:
        """Raise ``ValueError`` if a date-partitioned table has unpartitioned data files.

        Spark would ignore those files once partitions were written alongside them.
        """
        if self.date_column and self.has_loose_files():
            raise ValueError(
                f"{self.path} has no partitions by {self.date_column}, so it can only be replaced"
                " as a whole. Do that first, or write to another folder."
            )

    def upsert(self, rows: DataFrame, keys: list[str]) -> None:
        """Upsert rows by ``keys``, rewriting only the affected date partitions."""
        self.recover()
        if existing_dates := self.stored_among(self.rows_per_date(rows)):
            unmatched_df = self.read(existing_dates).join(rows, keys, "left_anti")
            self.revise(unmatched_df.unionByName(rows.select(*self.columns)))
        else:
            self.replace_dates(rows)

    def _partition(self, day: date) -> str:
        return f"{self.path}/{self.date_column}={day}"

    def _stage_and_apply(self, rows: DataFrame, overwrite_mode: str) -> None:
        with overridden(rows.sparkSession, _MAX_PARALLELISM_SETTINGS):
            self._staged.overwrite(self._balanced(rows))
        files.create_marker_file(
            self.spark, f"{self._staged.path}/_READY-{overwrite_mode}"
        )
        self._apply_staged(overwrite_mode)

    def _apply_staged(self, overwrite_mode: str) -> None:
        staged = self._staged
        self._save(staged.read(), self.path, overwrite_mode)
        files.move(
            self.spark,
            f"{staged.path}/_READY-{overwrite_mode}",
            f"{staged.path}/_APPLIED",
        )
        # Truncate the staging table so no copy of the rows outlives their retention period.
        staged.clear()

    def _balanced(self, rows: DataFrame) -> DataFrame:
        rows = rows.select(*self.columns)
        return rows.hint("rebalance", self.date_column) if self.date_column else rows

    def _save(self, rows: DataFrame, path: str, overwrite_mode: str) -> None:
        if not self.date_column:
            rows.write.mode("overwrite").parquet(path)
            return
        writer = rows.sortWithinPartitions(self.date_column, *self.sort_by).write
        writer = writer.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        with overridden(rows.sparkSession, _MAX_PARALLELISM_SETTINGS):
            writer.partitionBy(self.date_column).parquet(path)


class OutputFolder:
    """The folder that a job writes its tables to. Defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = path or files.create_scratch_folder(spark)

    def table(
        self,
        name: str,
        schema: str,
        date_column: str | None = None,
        sort_by: Iterable[str] = (),
    ) -> Table:
        """Return the table ``name``, laid out so that this folder can be another job's input."""
        return Table(
            self.spark,
            f"{self.path}/{name}.parquet",
            schema,
            date_column,
            tuple(sort_by),
        )

    def table_for(
        self,
        name: str,
        rows: DataFrame,
        date_column: str | None = None,
        sort_by: Iterable[str] = (),
    ) -> Table:
        """Return the table ``name`` with the schema of ``rows``, a batch or streaming DataFrame."""
        schema = ", ".join(f"{column} {data_type}" for column, data_type in rows.dtypes)
        return self.table(name, schema, date_column, sort_by)

    def save(
        self,
        name: str,
        rows: DataFrame,
        date_column: str | None = None,
        sort_by: Iterable[str] = (),
    ) -> DataFrame:
        """Create or replace the table ``name`` with ``rows`` and read it back."""
        table = self.table_for(name, rows, date_column, sort_by)
        table.replace(rows)
        return table.read()
