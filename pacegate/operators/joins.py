"""Many-to-one joins: size-checked broadcast joins and salted joins for hot keys."""

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
)

MAX_SMALL_ROWS = 100_000
MAX_SMALL_BYTES = 16 << 20

# Keys with more rows than this are salted. Only the largest keys are candidates, which limits
# the broadcast size; any other key has under 0.01% of the rows and is joined unsalted.
ROWS_PER_SALT = 10_000
MAX_HOT_KEYS = 10_000

# Maximum number of salts per key, set higher than a cluster's core count.
MAX_SALTS = 50_000


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate a row's size in memory: 8 bytes per field plus any variable-length content."""
    content_sizes = [
        coalesce(octet_length(rows[name].cast("string")), lit(0))
        for name, dtype in rows.dtypes
        if dtype.startswith(("string", "binary", "array", "struct", "map"))
    ]
    return sum(content_sizes, lit(8 * len(rows.columns)).cast("long"))


@lru_cache(maxsize=4)
def _measure_size(rows: DataFrame) -> tuple[int, int]:
    """Return the row count and estimated bytes. Cached, as jobs often join a table repeatedly."""
    n_rows, n_bytes = rows.agg(count("*"), F.sum(_estimate_row_bytes(rows))).first()
    return n_rows, n_bytes or 0


def is_small(rows: DataFrame) -> bool:
    """Check whether a DataFrame is within the row and byte limits for one task or a broadcast."""
    n_rows, n_bytes = _measure_size(rows)
    return n_rows <= MAX_SMALL_ROWS and n_bytes <= MAX_SMALL_BYTES


def broadcast_if_small(
    rows: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is small; otherwise leave it to shuffle.

    Pass ``sized_like`` to measure a DataFrame that is cheaper to read and at least as large.
    """
    return (
        broadcast(rows)
        if is_small(rows if sized_like is None else sized_like)
        else rows
    )


def salted_lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: list[str],
    how: str = "left",
    fact_count: str | None = None,
) -> DataFrame:
    """Join facts to a dimension that has few rows per key and may be too large to broadcast.

    A hot key's facts are spread over several tasks and its dimension rows are replicated for each
    salt. The salt is derived from the input partition id, which also distributes duplicate rows
    and is stable across task retries. ``fact_count`` names a dimension column with a precomputed
    fact count per key, which avoids an aggregation. ``how`` is "left" or "inner".
    """
    if fact_count:
        key_counts = dimension.select(*keys, col(fact_count).alias("count"))
    else:
        key_counts = facts.groupBy(*keys).count()
    n_salts = least(ceil(col("count") / ROWS_PER_SALT), lit(MAX_SALTS))
    hot_keys = broadcast(
        key_counts.filter(col("count") > ROWS_PER_SALT)
        .distinct()
        .orderBy(desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, n_salts.cast("int").alias("_salts"))
    )
    salts_per_key = coalesce("_salts", lit(1))
    salted_facts = facts.withColumn("_source", spark_partition_id()).join(
        hot_keys, keys, "left"
    )
    salted_facts = salted_facts.select(
        *facts.columns, (col("_source") % salts_per_key).alias("_salt")
    )
    salted_dimension = dimension.join(hot_keys, keys, "left").select(
        *dimension.columns, explode(sequence(lit(0), salts_per_key - 1)).alias("_salt")
    )
    return salted_facts.join(salted_dimension, [*keys, "_salt"], how).drop("_salt")


def broadcast_or_salted_lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: list[str],
    how: str = "left",
    fact_count: str | None = None,
) -> DataFrame:
    """Broadcast join a narrow dimension if it is small; otherwise use ``salted_lookup``."""
    if is_small(dimension):
        return facts.join(broadcast(dimension), keys, how)
    return salted_lookup(facts, dimension, keys, how, fact_count)
