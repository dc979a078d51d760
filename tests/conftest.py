import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from pacegate.analytics import speeds
from pacegate.operators import joins
from pacegate.session import overridden, start_session
from tests.builders import write_tables
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """A session with cross joins disabled and a zone far from UTC to expose time zone bugs."""
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.crossJoin.enabled": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """The directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(sample_root: Path) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(sample_root: Path) -> str:
    return str(sample_root / "sf0.1")


@pytest.fixture(scope="session")
def odd(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Small edge-case tables with ties, duplicates, nulls and boundary values for every rule."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **dict.fromkeys(generate_edge_case_tables(), [])
    )


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force the large-table code paths on small inputs: shuffle joins, salting and chunking."""
    monkeypatch.setattr(joins, "MAX_SMALL_ROWS", 1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    monkeypatch.setattr(speeds, "CHUNK_ROWS", 25)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with overridden(spark, settings):
        yield


@pytest.fixture
def lose_executors(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Callable[[], None]:
    """Simulate executor loss: drop shuffle and cached data on demand and before Parquet writes."""
    java_context = spark.sparkContext._jsc
    original_write = DataFrameWriter.parquet

    def simulate_executor_loss():
        spark_env = java_context.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in java_context.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)

    def write_after_executor_loss(*args, **kwargs):
        simulate_executor_loss()
        original_write(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)
    return simulate_executor_loss
