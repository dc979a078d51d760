"""Deduplicate lines shared by many documents, such as licences, banners and disclaimers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    btrim,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    length,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
)

from pacegate.llm.expressions import WHITE_SPACE, ascii_lower, index_range, let
from pacegate.llm.rows import column, deduplicate_by_id
from pacegate.operators.joins import broadcast_or_salted_lookup
from pacegate.storage.files import temporary_folder
from pacegate.storage.tables import stored


def _split_lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return doc_id, position and a 128-bit hash per trimmed line of at least ``min_chars``."""
    lines = docs.select(
        "doc_id", posexplode(_split_lines(col("text"))).alias("position", "line")
    )
    stripped = btrim("line", lit(WHITE_SPACE))
    digest = substring(unhex(sha2(ascii_lower(stripped), 256)), 1, 16)
    return lines.filter(length(stripped) >= min_chars).select(
        "doc_id", "position", digest.alias("hash")
    )


def find_common_line_positions(
    docs: DataFrame, min_chars: int, min_docs: int
) -> DataFrame:
    """Return (doc_id, dropped), where ``dropped`` is the sorted positions of lines to remove."""
    with temporary_folder(docs.sparkSession) as temp_dir:
        line_hashes = stored(_hash_lines(docs, min_chars), temp_dir)
        line_counts = line_hashes.groupBy("hash").agg(
            count_distinct("doc_id").alias("n_docs"),
            count("*").alias("n_lines"),
            F.max("doc_id").alias("keeper"),
        )
        common_lines = stored(line_counts.filter(col("n_docs") >= min_docs), temp_dir)
        occurrences = broadcast_or_salted_lookup(
            line_hashes, common_lines, ["hash"], "inner", fact_count="n_lines"
        )
        duplicates_by_doc = occurrences.filter(col("doc_id") != col("keeper")).groupBy(
            "doc_id"
        )
        return stored(
            duplicates_by_doc.agg(sort_array(collect_list("position")).alias("dropped"))
        )


def drop_common_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Remove lines found in at least ``min_docs`` documents from all but the highest doc_id.

    Text is split on line feeds. Lines are compared after trimming whitespace and lowercasing ASCII
    letters, and are ignored if fewer than ``min_chars`` code points remain. Returns doc_id,
    ``n_lines``, the ``dropped`` positions, the cleaned ``text``, and a ``document`` struct holding
    the input row with the cleaned text. Extra columns appear only in that struct, to avoid name
    collisions.

    A null or empty text counts as one empty line, and a text becomes empty if all its lines are
    removed. A line repeated within a document counts once towards ``min_docs``, and its copies are
    removed together. Long texts are not truncated, duplicate ids are handled by
    ``deduplicate_by_id``, and empty input yields an empty result.
    """
    unique_docs = deduplicate_by_id(docs)
    drop_positions = find_common_line_positions(
        unique_docs.select("doc_id", "text"), min_chars, min_docs
    )
    nested_docs = unique_docs.select(
        "doc_id", struct(*map(column, docs.columns)).alias("document")
    )
    lines = _split_lines(col("document.text"))
    dropped = coalesce("dropped", array())

    def filter_lines(all_lines: Column) -> Column:
        return transform(
            array_except(index_range(size(all_lines)), dropped), lambda i: all_lines[i]
        )

    # Force a sort-merge join: positions compress so well that Spark would underestimate their size
    # and broadcast a table that is far too large.
    cleaned = nested_docs.join(drop_positions.hint("merge"), "doc_id", "left").select(
        "doc_id",
        size(lines).cast("long").alias("n_lines"),
        dropped.alias("dropped"),
        concat_ws("\n", let(lines, filter_lines)).alias("text"),
        "document",
    )
    return cleaned.withColumn(
        "document", col("document").withField("text", col("text"))
    )
