"""All URLs in this module are synthetic test data."""

import re
from collections import Counter
from itertools import combinations
from random import Random
from string import ascii_lowercase

import pytest

from pacegate.llm.queries import (
    LISTED_URL_RULES,
    UNWANTED_HOST_WORDS,
    url_verdict_report,
)
from pacegate.llm.urls import RULE_SCHEMA, MiningConfig, classify_urls, mine_block_rules
from tests.llm.corpus import collect_by_id, table

LABELLED_SCHEMA = "url STRING, unwanted BOOLEAN"
PAGES_SCHEMA = "page_id BIGINT, url STRING"


def generate_labelled_urls(rng, count):
    for _ in range(count):
        host = rng.sample(["free", "news", "prize", "shop", "club", "city", "dice"], 2)
        path = rng.sample(["win", "read", "now", "help", "list"], 2)
        unwanted = "dice" in host or ("free" in host and "win" in path)
        tokens = [f"host:{word}" for word in (*host, "example")] + [
            f"path:{word}" for word in path
        ]
        url = f"http://{'-'.join(host)}.example/{'/'.join(path)}/{rng.randrange(99)}"
        yield url, unwanted, tokens


def rules_by_brute_force(labelled, max_tokens=None):
    totals, support = Counter(), Counter()
    for _, unwanted, tokens in labelled:
        sizes = range(max_tokens or len(tokens))
        itemsets = [
            itemset for n in sizes for itemset in combinations(sorted(tokens), n + 1)
        ]
        totals.update(itemsets)
        support.update(itemsets * unwanted)
    confidence = {
        rule: (n + 1) / (totals[rule] + 2) for rule, n in support.items() if n >= 5
    }
    candidates = {rule: value for rule, value in confidence.items() if value >= 0.85}
    return {
        rule: (support[rule], value)
        for rule, value in candidates.items()
        if not any(
            set(other) < set(rule) and candidates[other] >= value
            for other in candidates
        )
    }


def rules_to_dict(rules_df):
    rows = rules_df.collect()
    assert len({tuple(row.tokens) for row in rows}) == len(rows)
    return {tuple(row.tokens): (row.support, row.confidence) for row in rows}


def build_labelled_url(words, unwanted):
    tokens = ["host:example", *(f"path:{word}" for word in words)]
    return "http://example/" + "/".join(words), unwanted, tokens


def test_mined_rules_match_brute_force_and_classify_held_out_urls(spark):
    rng = Random(1)
    training = [
        (url, unwanted != (rng.random() < 0.03), tokens)
        for url, unwanted, tokens in generate_labelled_urls(rng, 3000)
    ]
    expected = rules_by_brute_force(training)
    rules_df = mine_block_rules(
        table(spark, LABELLED_SCHEMA, [row[:2] for row in training])
    )
    assert rules_to_dict(rules_df) == expected
    assert {("host:dice",), ("host:free", "path:win")} <= expected.keys()

    held_out = list(generate_labelled_urls(rng, 500))
    pages_df = table(
        spark, PAGES_SCHEMA, [(i, row[0]) for i, row in enumerate(held_out)]
    )
    verdicts = collect_by_id(classify_urls(pages_df, rules_df), "page_id")
    assert [verdicts[i].verdict == "block" for i in range(500)] == [
        row[1] for row in held_out
    ]


def test_longest_listed_rule_takes_precedence_over_mined_rules(spark):
    cases = [
        (
            "https://A.Example.ORG/es/1?x#y",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        (
            "http://dice.example.org/en/21",
            "dice.example.org",
            "/en/21",
            "org/",
            "allow",
        ),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://com/de/", "com", "/de/", "com/de/", "block"),
        ("http://dice.com/fr/", "dice.com", "/fr/", "com/fr/", "allow"),
        ("http://dice.com/DE/", "dice.com", "/DE/", None, "block"),
        ("http://É.org:80/?u=http://a.com/de/", "É.org:80", "/", None, "allow"),
        (
            "://a.borg/\n/" + "x" * 100_000,
            "a.borg",
            "/\n/" + "x" * 100_000,
            None,
            "allow",
        ),
        ("dice.example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = table(
        spark, PAGES_SCHEMA, [(i, case[0]) for i, case in enumerate(cases)]
    )
    mined_rules_df = table(spark, RULE_SCHEMA, [(["host:dice"], "host:dice", 9, 0.9)])
    verdicts = collect_by_id(
        classify_urls(pages_df, mined_rules_df, LISTED_URL_RULES), "page_id"
    )
    assert [verdicts[i][1:5] for i in range(len(cases))] == [case[1:] for case in cases]


@pytest.mark.parametrize(("lengths", "max_tokens"), [((2, 16), 3), ((12, 16), 4)])
def test_mines_all_rules_regardless_of_url_length(spark, lengths, max_tokens):
    rng, labelled = Random(2), []
    for _ in range(400):
        words = rng.sample(ascii_lowercase[:20], rng.randint(*lengths))
        unwanted = {"a", "k", "t"} <= set(words) or {"b", "c"} <= set(words)
        labelled.append(build_labelled_url(words, unwanted != (rng.random() < 0.05)))
    df = table(spark, LABELLED_SCHEMA, [row[:2] for row in labelled])
    expected = rules_by_brute_force(labelled, max_tokens)
    assert ("path:a", "path:k", "path:t") in expected
    assert (
        rules_to_dict(mine_block_rules(df, MiningConfig(max_rule_tokens=max_tokens)))
        == expected
    )


@pytest.mark.parametrize("n_fillers", [0, 7])
def test_mines_rules_with_many_tokens_from_short_or_long_urls(spark, n_fillers):
    required = ["free", "win", "now", "big", "prize"]
    filler = ascii_lowercase[:n_fillers]
    labelled = [
        *[build_labelled_url([*required, *filler], True)] * 10,
        *[
            build_labelled_url([*subset, *filler], False)
            for subset in combinations(required, 4)
        ]
        * 3,
    ]
    rules_df = mine_block_rules(
        table(spark, LABELLED_SCHEMA, [row[:2] for row in labelled])
    )
    expected = {tuple(sorted(f"path:{word}" for word in required)): (10, 11 / 12)}
    assert rules_to_dict(rules_df) == rules_by_brute_force(labelled) == expected


def test_rule_support_is_summed_across_short_and_long_urls(spark):
    filler = list(ascii_lowercase[:15])
    labelled = [
        *[build_labelled_url(["free", "win"], True)] * 3,
        *[build_labelled_url(["free", "win", *filler], True)] * 2,
        *[build_labelled_url(words, False) for words in (["free"], ["win"])] * 50,
        build_labelled_url(filler, False),
    ]
    rules_df = mine_block_rules(
        table(spark, LABELLED_SCHEMA, [row[:2] for row in labelled])
    )
    assert rules_to_dict(rules_df) == {("path:free", "path:win"): (5, 6 / 7)}


@pytest.mark.parametrize("n_wanted", [0, 1])
def test_long_duplicate_urls_do_not_cause_combinatorial_explosion(
    spark, as_if_large, n_wanted
):
    words = [a + b for a in "abcdefgh" for b in "abcdefgh"]
    long_url = "http://a.example/" + "/".join(words)
    rows = [
        *[(long_url, True), ("http://b.example/", False)] * 30,
        *[(long_url, False)] * n_wanted,
        (None, True),
        ("x", None),
    ]
    tokens = ["host:a", *(f"path:{word}" for word in words)]
    expected = {(token,): (30, 31 / (32 + n_wanted)) for token in tokens}
    assert (
        rules_to_dict(mine_block_rules(table(spark, LABELLED_SCHEMA, rows))) == expected
    )


def test_empty_training_set_produces_no_rules(spark):
    assert mine_block_rules(table(spark, LABELLED_SCHEMA, [])).collect() == []


def test_report_blocks_exactly_the_unwanted_hosts(spark, large_sample):
    unlisted = url_verdict_report(spark, large_sample).filter("rule IS NULL").collect()
    should_block = [
        bool(set(re.findall("[a-z]+", row.host)) & set(UNWANTED_HOST_WORDS))
        for row in unlisted
    ]
    assert (
        any(should_block)
        and [row.verdict == "block" for row in unlisted] == should_block
    )
