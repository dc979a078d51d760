"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output and is persisted to the cluster's shared storage, so
losing an executor recomputes at most part of one stage. The first four stages preserve their input
columns, including extra ones. Every stage drops rows with a null doc_id, deduplicates on doc_id,
treats null text as empty, and returns no rows for empty input.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, when

from pacegate.cli import main
from pacegate.llm import decontamination, lines, packing, quality, simhash, tokens
from pacegate.llm.rows import read_table, exclude_ids
from pacegate.storage.tables import stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents using the quality rules and the source-level quality decision."""
    return exclude_ids(docs, quality.judge_by_host(docs).filter(~col("kept")))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents and recompute ``n_chars`` where the text changed."""
    document = col("document")
    if "n_chars" in docs.columns:
        n_chars = when(size("dropped") > 0, length("text")).otherwise(
            document["n_chars"]
        )
        document = document.withField("n_chars", n_chars)
    return (
        lines.drop_common_lines(docs)
        .select(document.alias("document"))
        .select("document.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates with SimHash, keeping the lowest doc_id in each cluster."""
    clusters = simhash.near_copy_groups(docs, shingle_words=3, max_distance=2)
    return exclude_ids(docs, clusters.filter(col("doc_id") != col("component_id")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with the ``benchmark`` table in ``sf_dir``."""
    contamination = decontamination.measure_contamination(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return exclude_ids(docs, contamination.filter(size("hits") > 0))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's token ids, sequence and position."""
    return packing.pack(tokens.tokenize_documents(docs)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_common_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    sys.exit(main(catalog={"run": run}))
