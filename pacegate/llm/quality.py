"""Document quality rules with host-level classification.

A single bad page says little about its site, and small samples give noisy rates. Failures are
therefore aggregated per host and shrunk towards the corpus mean by a beta prior, which is fitted
to the hosts by the method of moments (Kleinman, JASA 1973). Only DataFrame functions
are used.
"""

from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count_if,
    flatten,
    get,
    inline,
    least,
    length,
    lit,
    nullif,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from pacegate.llm.expressions import (
    WORD_PATTERN,
    ascii_lower,
    index_range,
    let,
    map_windows,
    url_host,
    extract_words,
)
from pacegate.llm.rows import deduplicate_by_id
from pacegate.operators.joins import broadcast_or_salted_lookup
from pacegate.storage.tables import stored

SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules and for classifying hosts by smoothed failure rate.

    The first two are the base rules, which apply even to trusted hosts. The prior's weight is
    capped at ``max_prior_docs`` documents, so a large host is always classified by its own data.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    repeat_window: int = 8
    max_symbols_per_word: float = 0.1
    max_dup_line_share: float = 0.5
    word_length: tuple[float, float] = (2.0, 12.0)
    trusted_below: float = 0.02
    blocked_above: float = 0.5
    max_prior_docs: float = 1000.0


def _count_repeated_words(words: Column, window_size: int) -> Column:
    """Count the words covered by a window that occurs more than once in ``words``."""

    def find_repeated_starts(ordered: Column) -> Column:
        duplicate_indices = F.filter(
            index_range(size(ordered) - 1),
            lambda i: ordered[i]["text"] == ordered[i + 1]["text"],
        )
        pairs = transform(
            duplicate_indices,
            lambda i: array(ordered[i]["start"], ordered[i + 1]["start"]),
        )
        return sort_array(flatten(pairs))

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: get(starts, i + 1) - start)
        return aggregate(
            gaps, lit(0), lambda total, gap: total + least(gap, lit(window_size))
        )

    # Distinct hashes rule out repeated windows in most texts, so only the rest need sorting.
    hashes = map_windows(words, window_size, lambda window, _: xxhash64(window))
    may_repeat = size(array_distinct(hashes)) < size(words) - window_size + 1
    windows = map_windows(
        words,
        window_size,
        lambda window, start: struct(window.alias("text"), start.alias("start")),
    )
    starts = let(sort_array(windows), find_repeated_starts)
    return when(may_repeat, let(starts, count_covered_words)).otherwise(0)


def compute_text_metrics(text: Column, repeat_window: int) -> Column:
    """Return a struct of the counts used by the quality rules. Lines without words are not counted."""

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words, repeat_window),
            "n_lines": size(lines),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        extract_words(text),
        lambda words: let(lines_with_words, partial(build_metrics, words)),
    )


def _build_base_rules(rules: QualityRules) -> dict[str, Column]:
    n_words = col("n_words")
    return {
        "too_short": n_words < rules.min_words,
        "repeated_words": 100 * col("n_repeat_words")
        > rules.max_repeat_percent * n_words,
    }


def _build_all_rules(rules: QualityRules) -> dict[str, Column]:
    n_words, (min_length, max_length) = col("n_words"), rules.word_length
    return _build_base_rules(rules) | {
        "symbols": col("n_symbols") > rules.max_symbols_per_word * n_words,
        "repeated_lines": col("n_dup_lines")
        > rules.max_dup_line_share * col("n_lines"),
        "word_length": ~col("word_chars").between(
            min_length * n_words, max_length * n_words
        ),
    }


def _extract_domain(source: Column) -> Column:
    """Return the source name or URL host without port and ``www``, or null if it is blank."""
    host = when(source.contains("://"), url_host(source)).otherwise(
        ascii_lower(trim(source))
    )
    return nullif(regexp_replace(host, r"^www\d*\.|:\d+$", ""), lit(""))


def evaluate_quality_rules(
    docs: DataFrame, rules: QualityRules, source: str = "source"
) -> DataFrame:
    """Return each document's host, metrics, ``base_failed`` flag and ``failed_rules`` names."""
    unique_docs = deduplicate_by_id(
        docs.select("doc_id", "text", col(source).cast("string").alias("source"))
    )
    metrics = unique_docs.select(
        "doc_id",
        _extract_domain(col("source")).alias("host"),
        inline(
            array(compute_text_metrics(coalesce("text", lit("")), rules.repeat_window))
        ),
    )
    failed_rules = [
        when(condition, name) for name, condition in _build_all_rules(rules).items()
    ]
    return metrics.withColumns(
        {
            "base_failed": reduce(or_, _build_base_rules(rules).values()),
            "failed_rules": array_compact(array(*failed_rules)),
        }
    )


def fit_beta_prior(hosts: DataFrame, max_prior_docs: float) -> tuple[float, float]:
    """Fit a beta prior to per-host (n_docs, n_failed) counts and return (alpha, beta).

    The more overdispersed the failure rates, the weaker the prior. If dispersion cannot be
    estimated, as with a single host or one document per host, the prior's weight is two documents.
    """
    n_docs = col("n_docs").cast("double")
    n_failed = col("n_failed").cast("double")
    n_hosts, total_docs, total_failed, squared_sizes, weighted_squares = hosts.agg(
        F.count("*"),
        F.sum(n_docs),
        F.sum(n_failed),
        F.sum(n_docs * n_docs),
        F.sum(n_failed * n_failed / n_docs),
    ).first()
    if not n_hosts:
        return 1.0, 1.0
    mean = total_failed / total_docs
    bernoulli_variance = mean * (1 - mean)
    scale = bernoulli_variance * (
        total_docs - squared_sizes / total_docs - (n_hosts - 1)
    )
    strength = 2.0
    if scale > 0:
        correlation = (
            weighted_squares
            - total_docs * mean * mean
            - bernoulli_variance * (n_hosts - 1)
        ) / scale
        strength = max(1 / max(correlation, 1 / (max_prior_docs + 1)) - 1, strength)
    return mean * strength, (1 - mean) * strength


def classify_hosts(rule_results: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each host's document count, failures by rule, smoothed failure rate and verdict."""
    failures_by_rule = [
        count_if(array_contains("failed_rules", name)).alias(f"failed_{name}")
        for name in _build_all_rules(rules)
    ]
    n_failed = count_if(size("failed_rules") > 0).alias("n_failed")
    docs_with_host = rule_results.filter(col("host").isNotNull())
    hosts = stored(
        docs_with_host.groupBy("host").agg(
            F.count("*").alias("n_docs"), n_failed, *failures_by_rule
        )
    )

    alpha, beta = fit_beta_prior(hosts, rules.max_prior_docs)
    weight = col("n_docs") + alpha + beta
    rate = (col("n_failed") + alpha) / weight
    stddev = sqrt(rate * (1 - rate) / (weight + 1))
    verdict = (
        when(rate - stddev > rules.blocked_above, "blocked")
        .when(rate + stddev < rules.trusted_below, "trusted")
        .otherwise("screened")
    )
    return hosts.withColumns({"host_failure_rate": rate, "host_verdict": verdict})


def judge_by_host(
    docs: DataFrame, rules: QualityRules = QualityRules(), source: str = "source"
) -> DataFrame:
    """Return each document's metrics, host verdict and ``kept`` flag.

    ``source`` names a column of hostnames or URLs. A host is *blocked* or *trusted* when its
    smoothed failure rate is beyond the respective threshold by one posterior standard deviation,
    and *screened* otherwise. Documents are always rejected on blocked hosts, rejected on screened
    hosts if they fail any rule, and rejected on trusted hosts only if they fail a base rule.

    Null or empty texts have no words and fail; long texts are not truncated. A document without
    a host is screened and has a null rate. Identical texts are counted separately, ids are handled
    by ``deduplicate_by_id``, other columns are ignored, and empty input returns no rows.
    """
    rule_results = stored(evaluate_quality_rules(docs, rules, source))
    hosts = classify_hosts(rule_results, rules).select(
        "host", "n_docs", "host_failure_rate", "host_verdict"
    )
    has_host = col("host").isNotNull()
    classified = broadcast_or_salted_lookup(
        rule_results.filter(has_host), hosts, ["host"], fact_count="n_docs"
    )
    classified = classified.unionByName(
        rule_results.filter(~has_host).withColumn("host_verdict", lit("screened")),
        allowMissingColumns=True,
    )
    verdict = col("host_verdict")
    passes_host_policy = (verdict == "trusted") | (
        (verdict == "screened") & (size("failed_rules") == 0)
    )
    is_kept = (~col("base_failed") & passes_host_policy).alias("kept")
    return classified.select(
        *rule_results.columns, "host_failure_rate", "host_verdict", is_kept
    )
