"""Tests for how each operator handles null and duplicate ids, extra columns and empty input."""

from random import Random

import pytest
from pyspark.sql.functions import create_map, lit

from pacegate.llm import (
    decontamination,
    lines,
    packing,
    passages,
    quality,
    simhash,
    substrings,
    templates,
    tokens,
    urls,
)
from pacegate.llm.rows import deduplicate_by_id
from tests.llm.corpus import collect_by_id, table, generate_text

CONFLICTING_COLUMN_NAMES = "count n hash key start position host kept dropped document term spans row a.b".split()


def as_pages(docs):
    return docs.withColumnsRenamed(
        {"doc_id": "page_id", "text": "html", "source": "url"}
    )


OPERATORS = {
    "quality": quality.judge_by_host,
    "simhash": simhash.near_copy_groups,
    "passages": passages.remove_repeated_passages,
    "substrings": substrings.remove_repeated_substrings,
    "packing": lambda docs: packing.pack(tokens.tokenize_documents(docs)),
    "templates": lambda docs: templates.extract_main_text(as_pages(docs)),
    "lines": lambda docs: lines.drop_common_lines(docs).drop("document"),
    "decontamination": lambda docs: decontamination.measure_contamination(
        docs, docs.filter("doc_id = 2").withColumnRenamed("doc_id", "item_id")
    ),
    "urls": lambda docs: urls.classify_urls(
        as_pages(docs), table(docs.sparkSession, urls.RULE_SCHEMA, [])
    ),
}
SCHEMA = "doc_id BIGINT, text STRING, source STRING"


@pytest.mark.parametrize("name", OPERATORS)
def test_output_is_unaffected_by_dirty_rows_extra_columns_and_executor_loss(
    spark, lose_executors, name
):
    text = generate_text(Random(1), 70)
    source = "http://a.example/"
    clean_rows = [(1, text, source), (2, text, source), (3, None, None), (4, "", "")]
    dirty_df = table(
        spark,
        SCHEMA,
        [*clean_rows * 3, (None, text, source), (None, None, None), (1, None, source)],
    )
    input_df = dirty_df.select(
        "*",
        *[
            create_map(lit(1), lit(2)).alias(column)
            for column in CONFLICTING_COLUMN_NAMES
        ]
    )
    actual_df = OPERATORS[name](input_df)
    expected_df = OPERATORS[name](table(spark, SCHEMA, clean_rows))
    assert collect_by_id(actual_df, actual_df.columns[0]) == collect_by_id(
        expected_df, actual_df.columns[0]
    )
    assert actual_df.count() == 4


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    assert OPERATORS[name](table(spark, SCHEMA, [])).collect() == []


def test_deduplicate_by_id_keeps_row_with_max_text(spark):
    rows = [
        (1, "a", "z"),
        (1, "b", "x"),
        (1, "b", "y"),
        (1, None, "z"),
        (2, None, None),
        (None, "c", "z"),
    ]
    assert sorted(deduplicate_by_id(table(spark, SCHEMA, rows)).collect()) == [
        (1, "b", "y"),
        (2, None, None),
    ]
