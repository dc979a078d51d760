from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from pacegate.session import overridden


@pytest.fixture(autouse=True, scope="module")
def few_partitions(spark: SparkSession) -> Iterator[None]:
    with overridden(spark, {"spark.sql.shuffle.partitions": 3}):
        yield
