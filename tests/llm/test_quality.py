import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import avg, col, lit

from pacegate.llm import quality
from pacegate.llm.queries import host_quality_report
from pacegate.llm.rows import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    assign_ids,
    read_texts,
    table,
    generate_text,
    words,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_metrics(text):
    doc_words = words(text)
    ngrams = [tuple(doc_words[i : i + 8]) for i in range(len(doc_words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(doc_words) < 20 or 100 * len(repeated_positions) > 30 * len(doc_words),
    )


def assert_metrics_match(result, texts):
    actual = {
        key: tuple(row[name] for name in METRIC_COLUMNS)
        for key, row in collect_by_id(result).items()
    }
    assert actual == {key: expected_metrics(text) for key, text in texts.items()}


def test_metrics_match_reference_implementation(spark):
    rng = Random(1)
    repeated_phrase = generate_text(rng, 9)
    text_at_threshold = f"{repeated_phrase} {generate_text(rng, 42)} {repeated_phrase}"
    texts = assign_ids(
        [
            *EDGE_CASE_TEXTS,
            generate_text(rng, 19),
            generate_text(rng, 20),
            text_at_threshold,
            f"{repeated_phrase} {generate_text(rng, 41)} {repeated_phrase}",
            "a | b\n\n \na | b\na | b \n \n#1 <i> 100% & $5 *",
            *(" ".join(rng.choices("ab", k=40)) for _ in range(20)),
            generate_text(rng, 30_000) + f"\n{repeated_phrase}" * 3,
        ]
    )
    assert expected_metrics(text_at_threshold)[-2:] == (18, False)
    assert_metrics_match(
        quality.judge_by_host(documents(spark, texts).withColumn("source", lit("a"))),
        texts,
    )


def test_report_matches_sample_metrics_and_labels(spark, sample):
    report = host_quality_report(spark, sample)
    assert_metrics_match(report, read_texts(sample))
    labelled = report.join(read_table(spark, sample, "labels"), "doc_id").filter(
        "NOT base_failed"
    )
    retention_rates = dict(
        labelled.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.1


def test_classifies_hosts_by_smoothed_failure_rate(spark):
    rng = Random(2)

    def make_pages(source, n_clean, n_symbols=0, n_short=0):
        kinds = ["clean"] * n_clean + ["symbols"] * n_symbols + ["short"] * n_short
        body_by_kind = {
            "clean": generate_text(rng, 30),
            "symbols": " | ".join(words(generate_text(rng, 30))),
            "short": "",
        }
        return [(source, kind, f"Page {body_by_kind[kind]}") for kind in kinds]

    rows = [
        *make_pages("https://WWW.farm.example:8080/a", 3, 20),
        *make_pages("farm.example", 2, 25),
        *make_pages("manual.example", 300, 1, 1),
        *make_pages("forum.example", 40, 10),
        *make_pages("new.example", 0, 1),
        *make_pages(None, 1, 30),
    ]
    docs = table(
        spark,
        "doc_id INT, source STRING, kind STRING, text STRING",
        [(i, *row) for i, row in enumerate(rows)],
    )
    classified = quality.judge_by_host(docs).join(
        docs.select("doc_id", "kind"), "doc_id"
    )
    assert set(
        map(tuple, classified.select("host", "host_verdict", "kind", "kept").collect())
    ) == {
        ("farm.example", "blocked", "clean", False),
        ("farm.example", "blocked", "symbols", False),
        ("manual.example", "trusted", "clean", True),
        ("manual.example", "trusted", "symbols", True),
        ("manual.example", "trusted", "short", False),
        ("forum.example", "screened", "clean", True),
        ("forum.example", "screened", "symbols", False),
        ("new.example", "screened", "symbols", False),
        (None, "screened", "clean", True),
        (None, "screened", "symbols", False),
    }


def test_fitted_prior_recovers_true_beta_parameters(spark):
    rng = Random(3)
    doc_counts = [rng.randint(5, 200) for _ in range(3000)]
    failure_rates = [rng.betavariate(2, 8) for _ in doc_counts]
    rows = [
        (n, sum(rng.random() < rate for _ in range(n)))
        for n, rate in zip(doc_counts, failure_rates)
    ]
    prior = quality.fit_beta_prior(table(spark, "n_docs INT, n_failed INT", rows), 1000)
    assert prior == pytest.approx((2, 8), rel=0.1)


@pytest.mark.parametrize(
    ("hosts", "prior"),
    [
        ([], (1, 1)),
        ([(10, 1)], (0.2, 1.8)),
        ([(10, 0)] * 3, (0, 2)),
        ([(100, 10)] * 5, (100, 900)),
    ],
)
def test_prior_is_defined_for_empty_or_zero_variance_input(spark, hosts, prior):
    counts = table(spark, "n_docs INT, n_failed INT", hosts)
    assert quality.fit_beta_prior(counts, 1000) == pytest.approx(prior)
