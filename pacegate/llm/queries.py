"""Reports that run each operator over a full table in a corpus directory.

The operators return texts, spans and token ids. These reports replace them with counts and
checksums, so two runs over a corpus can be compared without storing two copies of it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_min,
    arrays_overlap,
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_extract,
    sha2,
    size,
    sort_array,
)

from pacegate.llm import (
    decontamination,
    lines,
    packing,
    passages,
    quality,
    simhash,
    substrings,
    templates,
    threads,
    tokens,
    urls,
)
from pacegate.llm.expressions import url_path
from pacegate.llm.rows import read_table
from pacegate.operators.joins import broadcast_or_salted_lookup

# Manually curated allow/block rules for hosts and paths. These take precedence over mined rules.
LISTED_URL_RULES = (
    urls.ListedRule("allow", "org", "/"),
    urls.ListedRule("block", "example.org", "/es/"),
    urls.ListedRule("block", "example.org", "/en/1"),
    urls.ListedRule("allow", "com", "/fr/"),
    urls.ListedRule("block", "com", "/de/"),
)

# Hostname keywords that label a page as unwanted regardless of its text.
UNWANTED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)


def _size(items: Column | str) -> Column:
    return size(items).cast("long")


def host_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, failed rules, host verdict and whether it is kept."""
    return quality.judge_by_host(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        "host_failure_rate",
        "host_verdict",
    )


def near_copy_report(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Report each document's SimHash and the minimum doc_id in its near-duplicate cluster."""
    docs = read_table(spark, data_dir, "documents")
    return simhash.near_copy_groups(docs, shingle_words, max_distance).withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed per document as near-duplicate passages, and list their sources."""
    deduplicated = passages.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        _size("passages").alias("n_passages"),
        sort_array(array_distinct("passages.source_id")).alias("source_ids"),
        array_min("passages.similarity").alias("least_similarity"),
        sha2("text", 256).alias("kept_sha256"),
    )


def repeated_substring_report(
    spark: SparkSession, data_dir: str, *, length: int = 100
) -> DataFrame:
    """Count the bytes removed per document by exact substring deduplication."""
    deduplicated = substrings.remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), length
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - F.length("kept")).alias("n_removed"),
        _size("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packing_report(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str | None = None,
    capacity: int = 2048,
) -> DataFrame:
    """Report the training sequence and offset assigned to each document chunk."""
    chunks = tokens.tokenize_documents(
        read_table(spark, data_dir, "documents"), tokenizer, capacity
    )
    return packing.pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def main_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, excluding site template boilerplate."""
    return templates.extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "n_blocks",
        "n_template_blocks",
    )


def conversation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a transcript of each conversation in reply order, with quoted text removed."""
    return threads.build_transcripts(read_table(spark, data_dir, "conversations"))


def common_line_report(
    spark: SparkSession, data_dir: str, *, min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Count the lines dropped per document because they appear in many documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return lines.drop_common_lines(docs, min_chars, min_docs).select(
        "doc_id",
        "n_lines",
        _size("dropped").alias("n_dropped"),
        sha2("text", 256).alias("kept_sha256"),
    )


def contamination_report(
    spark: SparkSession, data_dir: str, *, window: int = 10
) -> DataFrame:
    """Count the words and benchmark items that each document shares with the benchmark."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.measure_contamination(docs, benchmark, window).select(
        "doc_id",
        "n_words",
        _size("hits").alias("n_hit"),
        _size("item_ids").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (size("hits") > 0).alias("contaminated"),
        "n_near",
    )


def _label_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return (url, unwanted) from hostname keywords or the labels of the path's trailing doc_id."""
    path_id = regexp_extract(url_path(col("url")), r"(\d+)\D*$", 1)
    url_doc_ids = pages.select("url", path_id.try_cast("long").alias("doc_id"))
    is_bad = (col("quality") == 0) | (col("toxic") == 1)
    labelled = broadcast_or_salted_lookup(
        url_doc_ids, labels.select("doc_id", is_bad.alias("bad")), ["doc_id"]
    )
    has_unwanted_host = arrays_overlap(
        urls.tokenize_url(col("url")),
        lit([f"host:{word}" for word in UNWANTED_HOST_WORDS]),
    )
    return labelled.select("url", (has_unwanted_host | col("bad")).alias("unwanted"))


def url_verdict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page URL as allowed or blocked using curated rules and rules mined from labels."""
    pages = read_table(spark, data_dir, "pages")
    mined_rules = urls.mine_block_rules(
        _label_urls(pages, read_table(spark, data_dir, "labels"))
    )
    return urls.classify_urls(pages, mined_rules, LISTED_URL_RULES)
