"""Extract the main text of web pages by removing each site's template.

Content repeated across a site's pages is treated as boilerplate (Gibson, Punera and Tomkins,
WWW 2005). Each page is parsed once, subtrees are counted per host, and recurring subtrees are
removed with their descendants. Markup rules handle what frequency counts cannot: reader comments,
which never recur, and hosts with only a few pages.
"""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_distinct,
    explode,
    flatten,
    length,
    lit,
    make_valid_utf8,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from pacegate.llm.batches import split_batches_by_size
from pacegate.llm.expressions import index_range, let, url_host
from pacegate.llm.markup import parse_page
from pacegate.llm.rows import deduplicate_by_id, bitmap_filter
from pacegate.llm.tasks import Batches, map_batches
from pacegate.operators.joins import broadcast_or_salted_lookup
from pacegate.storage.tables import stored

BATCH_BYTES = 4 << 20

# Templates with up to this many subtrees are joined to their pages as a single array. Larger ones
# are joined with one row per subtree, which produces the same matches.
MAX_LISTED_SUBTREES = 1000

_SUBTREE_FIELDS = [
    ("hash", pa.int64()),
    ("in_article", pa.bool_()),
    ("first", pa.int32()),
    ("end", pa.int32()),
]
_PARSED_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("blocks", pa.list_(pa.string())),
        ("ruled_out", pa.list_(pa.int32())),
        ("subtrees", pa.list_(pa.struct(_SUBTREE_FIELDS))),
        ("article_hash", pa.int64()),
    ]
)


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for classifying a subtree as part of its host's template.

    A subtree must contain at least ``min_chars`` of text and appear on at least ``min_pages``
    pages. Outside the article, ``min_share`` of the host's pages is enough, since menus vary by
    section and adverts rotate. Inside it, ``min_share_in_article`` applies, since authors may
    legitimately repeat a sentence. Pages with the same article count once, so a frequently crawled
    article is not removed. If less than ``min_article_share`` of an article would remain, the
    host's pages are treated as near-duplicates and the article is kept intact.
    """

    min_chars: int = 16
    min_pages: int = 5
    min_share: float = 0.02
    min_share_in_article: float = 0.8
    min_article_share: float = 0.25


def _parse_pages(min_chars: int, batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches, "html", BATCH_BYTES):
        rows = [
            (row["page_id"], row["url"], *parse_page(row["html"], min_chars))
            for row in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_PARSED_SCHEMA))
        )


def _subtree_key(subtree: Column) -> Column:
    return xxhash64(subtree["hash"], subtree["in_article"])


def find_site_templates(parsed: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return (host, key) for each subtree that meets the template thresholds on its host."""
    pages_with_host = parsed.filter(col("host") != "")
    article_count = count_distinct("article_hash")
    host_counts = stored(
        pages_with_host.groupBy("host").agg(article_count.alias("n_pages"))
    )
    subtree_counts = (
        pages_with_host.select(
            "host", "article_hash", explode("subtrees").alias("subtree")
        )
        .groupBy(
            "host", _subtree_key(col("subtree")).alias("key"), "subtree.in_article"
        )
        .agg(article_count.alias("n_holders"))
        .filter(col("n_holders") >= rules.min_pages)
    )
    min_share = when(col("in_article"), rules.min_share_in_article).otherwise(
        rules.min_share
    )
    return (
        broadcast_or_salted_lookup(
            stored(subtree_counts), host_counts, ["host"], "inner"
        )
        .filter(col("n_holders") >= min_share * col("n_pages"))
        .select("host", "key")
    )


def _with_templates(parsed: DataFrame, templates: DataFrame) -> DataFrame:
    """Add ``template``, an array of host template keys that includes all those on the page."""
    template_keys = collect_list("key").alias("template")
    template_sizes = templates.groupBy("host").count()
    large_hosts = stored(
        template_sizes.filter(col("count") > MAX_LISTED_SUBTREES).select("host")
    )
    keys_by_host = stored(
        bitmap_filter(templates, large_hosts, "host", "left_anti")
        .groupBy("host")
        .agg(template_keys)
    )
    small_template_pages = broadcast_or_salted_lookup(
        bitmap_filter(parsed, large_hosts, "host", "left_anti"), keys_by_host, ["host"]
    )
    if large_hosts.isEmpty():
        return small_template_pages

    large_template_pages = bitmap_filter(parsed, large_hosts, "host")
    page_keys = large_template_pages.select(
        "page_id", "host", explode(transform("subtrees", _subtree_key)).alias("key")
    )
    matched_keys = (
        broadcast_or_salted_lookup(page_keys, templates, ["host", "key"], "inner")
        .groupBy("page_id")
        .agg(template_keys)
    )
    return small_template_pages.unionByName(
        large_template_pages.join(matched_keys.hint("merge"), "page_id", "left")
    )


def _template_block_positions(subtrees: Column, template: Column) -> Column:
    """Return the positions of the blocks inside any template subtree."""

    def get_block_positions(keys: Column) -> Column:
        template_subtrees = F.filter(
            subtrees, lambda subtree: array_contains(keys, _subtree_key(subtree))
        )
        return flatten(
            transform(template_subtrees, lambda s: sequence(s["first"], s["end"] - 1))
        )

    matched_keys = array_intersect(transform(subtrees, _subtree_key), template)
    return array_distinct(let(matched_keys, get_block_positions))


def extract_main_text(
    pages: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Extract the article text from each (page_id, url, html) row, removing the site template.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Returns page_id, url, ``text``, ``n_blocks`` and ``n_template_blocks``.

    Null or empty html yields empty text, and malformed markup is parsed on a best-effort basis.
    Pages without a host have no template. Long pages are not truncated, ids are handled by
    ``deduplicate_by_id``, extra columns are ignored, and empty input returns no rows.
    """
    deduplicated = deduplicate_by_id(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        make_valid_utf8(coalesce("html", lit(""))).alias("html"),
    )
    parsed = map_batches(
        deduplicated, partial(_parse_pages, rules.min_chars), _PARSED_SCHEMA
    )
    parsed = stored(parsed.withColumn("host", url_host(col("url"))))
    templates = stored(find_site_templates(parsed, rules))

    template = coalesce("template", array())
    non_article_subtrees = F.filter("subtrees", lambda subtree: ~subtree["in_article"])
    annotated = _with_templates(parsed, templates).withColumns(
        {
            "deleted": _template_block_positions(col("subtrees"), template),
            "deleted_around": _template_block_positions(non_article_subtrees, template),
        }
    )

    def join_blocks_except(positions_col: str) -> Column:
        retained_positions = array_except(
            index_range(size("blocks")), concat("ruled_out", positions_col)
        )
        return concat_ws(
            "\n", transform(retained_positions, lambda i: col("blocks")[i])
        )

    candidate_texts = annotated.withColumns(
        {
            "cut": join_blocks_except("deleted"),
            "whole": join_blocks_except("deleted_around"),
        }
    )
    has_enough_text = length("cut") >= rules.min_article_share * length("whole")
    deleted_positions = when(has_enough_text, col("deleted")).otherwise(
        col("deleted_around")
    )
    return candidate_texts.select(
        "page_id",
        "url",
        when(has_enough_text, col("cut")).otherwise(col("whole")).alias("text"),
        size("blocks").alias("n_blocks"),
        size(deleted_positions).alias("n_template_blocks"),
    )
