"""Classify URLs using allow/block lists and association rules mined from labelled data.

FP-growth finds token itemsets that are frequent among unwanted URLs. The itemsets are counted over
all labelled URLs, pruned by support, confidence and redundancy (Li, Han and Pei, ICDM 2001), and
matched through an inverted index keyed on each rule's rarest token.

FP-growth has no limit on itemset size, so one repeated URL with n tokens would generate 2^n
itemsets. Long URLs are therefore mined level-wise, one token at a time. The minimum support is
split between short and long URLs so that every frequent itemset meets the threshold in at least
one of the two groups (Savasere, Omiecinski and Navathe, VLDB 1995) and no rule is lost.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil, inf
from typing import Literal, NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    forall,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from pacegate.llm.expressions import url_host, url_path
from pacegate.llm.rows import deduplicate_by_id
from pacegate.operators.joins import broadcast_or_salted_lookup
from pacegate.storage.files import temporary_folder
from pacegate.storage.tables import empty_dataframe, stored

RULE_SCHEMA = "tokens ARRAY<STRING>, token STRING, support BIGINT, confidence DOUBLE"


class ListedRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds for association rule mining.

    A rule must match at least ``min_support`` of the unwanted URLs and at least ``min_count`` of
    them, and reach ``min_confidence`` after Laplace smoothing. Rule length is unlimited unless
    ``max_rule_tokens`` is set. URLs with more than ``short_tokens`` frequent tokens are treated as
    long, which affects the cost of mining but never the resulting rules.
    """

    min_support: float = 0.002
    min_count: int = 5
    min_confidence: float = 0.85
    max_rule_tokens: int | None = None
    short_tokens: int = 10


def tokenize_url(url: Column) -> Column:
    """Return a URL's distinct alphabetic tokens, prefixed with their component, e.g. ``path:en``."""
    query = regexp_extract(coalesce(url, lit("")), r"://[^?#]*\?([^#]*)", 1)

    def tokenize_component(component: str, text: Column) -> Column:
        words = regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)
        return transform(words, lambda word: concat(lit(f"{component}:"), word))

    component_tokens = (
        tokenize_component("host", url_host(url)),
        tokenize_component("path", url_path(url)),
        tokenize_component("query", query),
    )
    return array_distinct(concat(*component_tokens))


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every ``rule`` whose tokens are a subset of the row's ``tokens``."""
    rule_struct = struct(*[name for name in rules.columns if name != "token"])
    inverted_index = stored(
        rules.groupBy("token").agg(collect_list(rule_struct).alias("rules"))
    )
    postings = df.withColumn("token", explode("tokens"))
    matching_rules = F.filter(
        "rules",
        lambda rule: forall(
            rule["tokens"], lambda token: array_contains("tokens", token)
        ),
    )
    return broadcast_or_salted_lookup(
        postings, inverted_index, ["token"], "inner"
    ).select(*df.columns, "token", explode(matching_rules).alias("rule"))


def _prune_dominated_rules(
    rules: DataFrame, subset_rules: DataFrame, dominates: Column
) -> DataFrame:
    """Drop rules that have a proper subset ``rule`` in ``subset_rules`` satisfying ``dominates``."""
    is_shorter = size("rule.tokens") < size("tokens")
    dominated = _join_matching_rules(rules.drop("token"), subset_rules).filter(
        is_shorter & dominates
    )
    return rules.join(dominated.select("tokens"), "tokens", "left_anti")


def _support_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("support", "n_wanted")]


def _count_frequent_itemsets(
    token_sets: DataFrame,
    frequent: DataFrame,
    min_count: int,
    folder: str,
    proposed: DataFrame,
) -> DataFrame:
    """Return the frequent itemsets in ``proposed``, with their counts and rarest ``token``."""
    itemset_tokens = stored(
        proposed.select("tokens", explode("tokens").alias("token")), folder
    )
    rarest_token = F.min(struct(col("support") + col("n_wanted"), "token"))["token"]
    token_counts = broadcast_or_salted_lookup(
        itemset_tokens, frequent, ["token"], "inner"
    )
    candidates = token_counts.groupBy("tokens").agg(rarest_token.alias("token"))
    grouped_matches = _join_matching_rules(token_sets, candidates).groupBy(
        "rule.tokens", "token"
    )
    return stored(
        grouped_matches.agg(*_support_aggregates()).filter(col("support") >= min_count),
        folder,
    )


def _mine_with_fp_growth(
    baskets: DataFrame, min_support: float, max_tokens: float
) -> DataFrame:
    """Return the sorted ``tokens`` of itemsets found in at least ``min_support`` of the baskets."""
    itemsets = (
        FPGrowth(itemsCol="tokens", minSupport=min_support).fit(baskets).freqItemsets
    )
    within_limit = itemsets.filter(size("items") <= max_tokens)
    return within_limit.select(sort_array("items").alias("tokens"))


def _mine_levelwise(
    baskets: DataFrame,
    min_count: int,
    max_tokens: float,
    count_itemsets: Callable[[DataFrame], DataFrame],
) -> Iterator[DataFrame]:
    """For each size, yield the itemsets found in at least ``min_count`` baskets, with their counts.

    A token that excludes no wanted URL cannot increase the confidence of any rule (Li, TKDE 2006).
    An itemset is therefore not extended if it matches no wanted URLs, or as many as one of its
    subsets does. Mining stops when there are no itemsets left to extend.
    """
    basket_counts = baskets.groupBy("tokens").count()

    def extend_itemsets(
        matching_baskets: DataFrame, prefix: Column, extensions: Column
    ) -> DataFrame:
        exploded = matching_baskets.select(
            prefix.alias("stem"), explode(extensions).alias("added"), "count"
        )
        tokens = concat("stem", array("added")).alias("tokens")
        candidate_counts = exploded.groupBy(tokens).agg(F.sum("count").alias("count"))
        return count_itemsets(candidate_counts.filter(col("count") >= min_count))

    level = previous_level = extend_itemsets(basket_counts, array(), col("tokens"))
    yield level
    suffix_tokens = F.filter("tokens", lambda token: token > array_max("rule.tokens"))
    (max_basket_size,) = basket_counts.agg(F.max(size("tokens"))).first()
    for _ in range(1, min(max_basket_size, max_tokens)):
        with_false_positives = level.filter(col("n_wanted") > 0)
        prefixes = _prune_dominated_rules(
            with_false_positives,
            previous_level,
            col("rule.n_wanted") == col("n_wanted"),
        )
        if prefixes.isEmpty():
            return
        previous_level = level
        level = extend_itemsets(
            _join_matching_rules(basket_counts, prefixes),
            col("rule.tokens"),
            suffix_tokens,
        )
        yield level


def _mine_frequent_itemsets(
    examples: DataFrame, config: MiningConfig, folder: str
) -> Iterator[DataFrame]:
    """Yield DataFrames of frequent itemsets and their counts, whose union covers every rule."""
    token_sets = stored(examples.groupBy("tokens").agg(*_support_aggregates()), folder)
    (n_unwanted,) = token_sets.agg(zeroifnull(F.sum("support"))).first()
    min_count = max(config.min_count, ceil(config.min_support * n_unwanted))
    token_counts = (
        token_sets.withColumn("token", explode("tokens"))
        .groupBy("token")
        .agg(*_support_aggregates())
    )
    frequent = stored(token_counts.filter(col("support") >= min_count), folder)
    count_itemsets = partial(
        _count_frequent_itemsets, token_sets, frequent, min_count, folder
    )

    unwanted = examples.filter(col("support") > 0)
    postings = unwanted.select("example", explode("tokens").alias("token"))
    tokens_by_example = broadcast_or_salted_lookup(
        postings, frequent, ["token"], "inner", "support"
    ).groupBy("example")
    baskets = stored(
        tokens_by_example.agg(sort_array(collect_list("token")).alias("tokens")), folder
    )
    is_long = size("tokens") > config.short_tokens
    n_short, n_long = baskets.agg(count_if(~is_long), count_if(is_long)).first()

    min_count_long = ceil(min_count * n_long / (n_short + n_long)) if n_long else 1
    min_count_short = min_count + 1 - min_count_long
    max_tokens = inf if config.max_rule_tokens is None else config.max_rule_tokens
    if n_short >= min_count_short:
        min_support_short = (min_count_short - 0.5) / n_short
        yield count_itemsets(
            _mine_with_fp_growth(
                baskets.filter(~is_long), min_support_short, max_tokens
            )
        )
    if n_long >= min_count_long:
        yield from _mine_levelwise(
            baskets.filter(is_long), min_count_long, max_tokens, count_itemsets
        )


def mine_block_rules(
    labelled: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine (tokens, token, support, confidence) block rules from (url, unwanted) rows.

    A rule is pruned if a proper subset of its tokens forms a rule with equal or higher confidence.
    Unlabelled rows are ignored, null URLs have no tokens, long URLs are not truncated, and
    duplicate rows are counted separately. Returns no rules if there are too few unwanted URLs.
    """
    spark = labelled.sparkSession
    unwanted = col("unwanted")
    support = col("support")
    examples = labelled.filter(unwanted.isNotNull()).select(
        monotonically_increasing_id().alias("example"),
        sort_array(tokenize_url(col("url"))).alias("tokens"),
        unwanted.cast("int").alias("support"),
        (~unwanted).cast("int").alias("n_wanted"),
    )
    confidence = ((support + 1) / (support + col("n_wanted") + 2)).alias("confidence")
    with temporary_folder(spark) as folder:
        if not (
            itemset_dfs := list(
                _mine_frequent_itemsets(stored(examples, folder), config, folder)
            )
        ):
            return empty_dataframe(spark, RULE_SCHEMA)
        scored = reduce(DataFrame.union, itemset_dfs).select(
            "tokens", "token", "support", confidence
        )
        rules = stored(
            scored.filter(col("confidence") >= config.min_confidence).distinct(), folder
        )
        dominates = col("rule.confidence") >= col("confidence")
        return stored(_prune_dominated_rules(rules, rules, dominates))


def _match_longest_rule(
    host: Column, path: Column, listed_rules: Iterable[ListedRule]
) -> Column:
    """Return (name, verdict) of the longest matching rule, or null. Block takes precedence on ties."""
    best_match = when(lit(False), lit(None).cast("STRUCT<name STRING, verdict STRING>"))
    for rule in sorted(
        listed_rules, key=lambda r: (len(r.host + r.path), r.verdict), reverse=True
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        fields = lit(rule.host + rule.path).alias("name"), lit(rule.verdict).alias(
            "verdict"
        )
        best_match = best_match.when(is_match, struct(*fields))
    return best_match


def classify_urls(
    pages: DataFrame, mined_rules: DataFrame, listed_rules: Iterable[ListedRule] = ()
) -> DataFrame:
    """Allow or block each (page_id, url) row, giving listed rules precedence over mined rules.

    Returns page_id, host, path, the listed ``rule``, the ``verdict``, and the tokens and
    confidence of the highest-confidence matching mined rule, with ties broken by higher support.

    URLs that are null or lack ``://`` have an empty host and path and are allowed. Long URLs are
    not truncated, ids are handled by ``deduplicate_by_id``, extra columns are ignored, and empty
    input returns no rows.
    """
    url = col("url")
    urls = deduplicate_by_id(pages.select("page_id", "url"), "page_id", "url")
    matches = _join_matching_rules(
        urls.select("page_id", tokenize_url(url).alias("tokens")), mined_rules
    )
    rank_key = struct("rule.confidence", "rule.support", "rule.tokens")
    best_matches = matches.groupBy("page_id").agg(F.max(rank_key).alias("mined"))

    parsed_urls = urls.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path")
    )
    listed_match = _match_longest_rule(col("host"), col("path"), listed_rules)
    mined_verdict = when(col("mined").isNull(), "allow").otherwise("block")
    return parsed_urls.join(best_matches, "page_id", "left").select(
        "page_id",
        "host",
        "path",
        listed_match["name"].alias("rule"),
        coalesce(listed_match["verdict"], mined_verdict).alias("verdict"),
        array_join("mined.tokens", " ").alias("mined_rule"),
        col("mined.confidence").alias("mined_confidence"),
    )
