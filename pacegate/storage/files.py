"""Marker files, checkpoints and scratch folders on the cluster's shared file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from pacegate.session import is_local


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names in a folder that match a glob pattern. Empty if the folder does not exist."""
    fs, glob_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return [status.getPath().getName() for status in fs.globStatus(glob_path) or []]


def has_data_files(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains anything besides partitions and Spark's hidden files."""
    fs, visible_glob = _resolve_hadoop_path(spark, f"{folder}/[!_.]*")
    _, partition_glob = _resolve_hadoop_path(spark, f"{folder}/[!_.]*=*")
    return len(fs.globStatus(visible_glob) or []) > len(
        fs.globStatus(partition_glob) or []
    )


def set_modification_time(spark: SparkSession, path: str, mtime_ms: int) -> None:
    """Set a file's modification time, which the streaming file source uses to order files."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.setTimes(hadoop_path, mtime_ms, -1)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Atomically move a file or folder to ``target``, which must not already exist."""
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Cannot move {source} to {target}")


def create_marker_file(spark: SparkSession, path: str) -> None:
    """Create an empty file that marks a step as complete."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new file. Fails if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def _get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_path = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_path and not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_path or tempfile.mkdtemp(prefix="pacegate-"))
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so it survives executor loss."""
    _get_shared_folder(df.sparkSession)
    return df.checkpoint()


def create_scratch_folder(spark: SparkSession, inside: str | None = None) -> str:
    """Create a folder that is deleted on application exit, by default under the shared folder."""
    path = f"{inside or _get_shared_folder(spark)}/job-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, inside: str | None = None) -> Iterator[str]:
    """Create a scratch folder and delete it when the context exits."""
    path = create_scratch_folder(spark, inside)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
