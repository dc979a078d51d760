"""Helpers for running this package's Python functions inside Spark tasks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from pacegate.storage import files

PACKAGE = "pacegate"

Batches = Iterator[pa.RecordBatch]


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())


@lru_cache(maxsize=1)
def _ship_package(spark: SparkSession) -> None:
    """Distribute the package to the executors as a zip, so it need not be installed there."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        _add_sources(archive, resources.files(PACKAGE), PACKAGE)
    path = f"{files.create_scratch_folder(spark)}/{PACKAGE}-{uuid.uuid4().hex}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def _to_struct_type(schema: str | pa.Schema) -> StructType:
    return (
        StructType.fromDDL(schema)
        if isinstance(schema, str)
        else from_arrow_schema(schema)
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | pa.Schema
) -> DataFrame:
    """Run ``mapInArrow`` with this package available on the executors."""
    _ship_package(df.sparkSession)
    return df.mapInArrow(
        func, schema if isinstance(schema, str) else from_arrow_schema(schema)
    )


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[Batches], Batches],
    schema: str | pa.Schema,
) -> DataFrame:
    """Run ``applyInArrow`` on each group's batches, with this package available on the executors."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)

    _ship_package(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(apply, _to_struct_type(schema))


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Batches],
    schema: str | pa.Schema,
) -> DataFrame:
    """Cogroup two DataFrames and apply a function from this package to each key present in both."""
    spark_schema = _to_struct_type(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        batches = (
            func(left_group, right_group)
            if left_group.num_rows and right_group.num_rows
            else ()
        )
        return pa.Table.from_batches(
            [batch.cast(arrow_schema) for batch in batches], arrow_schema
        )

    _ship_package(left.sparkSession)
    # Re-alias the columns to avoid ambiguous references when both DataFrames share lineage.
    aliased_right = right.select(*(right[name].alias(name) for name in right.columns))
    return (
        left.groupBy(key)
        .cogroup(aliased_right.groupBy(key))
        .applyInArrow(apply, spark_schema)
    )
