"""Shared helpers for reading, normalizing and filtering operator input rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    pmod,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from pacegate.operators.joins import broadcast_if_small
from pacegate.storage.tables import stored

# Size, in 64-bit words, of the bitmap used to filter rows before a shuffle.
FILTER_WORDS = 1 << 18


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def column(name: str) -> Column:
    """Return a column reference, quoting the name so dots and spaces are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Return one row per id.

    Rows with a null id cannot be referenced and are dropped. Among duplicates, the row with the
    greatest ``content`` is kept. The duplicate check reads only the ids, so a table with a unique
    key is not shuffled unless its partitioning would leave most cores idle.
    """
    valid_df = df.filter(col(key).isNotNull())
    ids = valid_df.select(col(key).alias("id"), spark_partition_id().alias("part"))
    partition_span = F.max("part") - F.min("part") + 1
    n_rows, n_ids, n_partitions = ids.agg(
        count("*"), count_distinct("id"), partition_span
    ).first()
    if n_rows == n_ids:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        return (
            valid_df.repartition(parallelism, key)
            if n_rows and 2 * n_partitions < parallelism
            else valid_df
        )
    row_struct = struct(*map(column, df.columns))
    max_row = max_by(row_struct, struct(content, row_struct.cast("string")))
    return (
        valid_df.groupBy(col(key).alias("id")).agg(max_row.alias("row")).select("row.*")
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Return (doc_id, text) deduplicated by id, with null text replaced by an empty string."""
    deduplicated = deduplicate_by_id(docs.select("doc_id", "text"))
    return deduplicated.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def bitmap_filter(
    df: DataFrame, keys_df: DataFrame, name: str, how: str = "left_semi"
) -> DataFrame:
    """Approximate a semi join on column ``name``, allowing false positives.

    The keys are hashed into a fixed-size bitmap, so it can be broadcast at any cardinality.
    With "left_anti", return the remaining rows instead.
    """
    key_hash = xxhash64(name)
    word = pmod(shiftright(key_hash, 6), lit(FILTER_WORDS))
    bit = pmod(key_hash, lit(64))
    mask = call_function("shiftleft", lit(1).cast("long"), bit.cast("int"))
    bitmap = keys_df.groupBy(word.alias("word")).agg(bit_or(mask).alias("bits"))
    is_set = (word == col("word")) & (col("bits").bitwiseAND(mask) != 0)
    return df.join(broadcast(bitmap), is_set, how)


def exclude_ids(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Deduplicate documents by id and drop those in ``excluded_df``, preserving all columns."""
    ids = broadcast_if_small(stored(excluded_df.select("doc_id")))
    return (
        deduplicate_by_id(docs)
        .join(ids, "doc_id", "left_anti")
        .select(*map(column, docs.columns))
    )
