import re
from collections import Counter
from hashlib import sha256
from itertools import groupby
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pacegate.llm import substrings
from pacegate.llm.batches import flatten_strings
from pacegate.llm.bwt import Transform, find_repeated_intervals
from pacegate.llm.queries import repeated_substring_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    assign_ids,
    read_texts,
    generate_text,
)

STRINGS = st.lists(
    st.lists(st.sampled_from(b"\0a\xff"), max_size=40).map(bytes),
    min_size=1,
    max_size=5,
)


def transform(strings):
    return Transform.of(*flatten_strings(pa.array(strings, pa.binary())))


def expected_substring_dedup(texts, length):
    seen, result = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                duplicate_mask[start : start + length] = b"x" * length
            seen.add(window)
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        result[i] = (
            i,
            len(data),
            [match.span() for match in re.finditer(b"x+", duplicate_mask)],
            deduplicated,
        )
    return result


@settings(deadline=None, database=None)
@given(STRINGS)
def test_bwt_lists_byte_preceding_each_sorted_suffix(strings):
    suffixes = sorted(
        (s[k:], i, k) for i, s in enumerate(strings) for k in range(len(s) + 1)
    )
    bwt = transform(strings)
    assert bwt.heads.tolist() == [
        row for row, (_, _, k) in enumerate(suffixes) if not k
    ]
    assert bwt.preceding.tolist() == [
        strings[i][k - 1] if k else 0 for _, i, k in suffixes
    ]


@settings(deadline=None, database=None)
@given(st.lists(STRINGS, min_size=1, max_size=4), st.integers(1, 6))
def test_bwt_merge_returns_repeated_windows_in_sorted_intervals(shards, length):
    windows = [
        s[k : k + length]
        for shard in shards
        for s in shard
        for k in range(len(s) - length + 1)
    ]
    window_counts = [
        np.array([max(len(s) - length + 1, 0) for s in shard]) for shard in shards
    ]
    window_ids, intervals = find_repeated_intervals(
        [*map(transform, shards)], window_counts, length
    )
    merged = [
        [windows[w] for w, _ in rows]
        for _, rows in groupby(zip(window_ids, intervals), lambda row: row[1])
    ]
    assert merged == [
        [window] * n for window, n in sorted(Counter(windows).items()) if n > 1
    ]
    assert len(set(window_ids)) == len(window_ids)


@pytest.mark.parametrize("bin_bytes", [1 << 20, 300])
def test_substring_deduplication_matches_brute_force(spark, monkeypatch, bin_bytes):
    monkeypatch.setattr(substrings, "BIN_BYTES", bin_bytes)
    rng = Random(1)
    base_text = generate_text(rng, 200)
    frequent_text = generate_text(rng, 20)
    long_text = generate_text(rng, 50_000)
    digits = "".join(rng.choices("0123456789", k=100))
    texts = assign_ids(
        [
            *EDGE_CASE_TEXTS,
            *(
                f"a{digits}b",
                f"c{digits[:99]}d",
                f"e{digits}",
                digits,
                digits[:50],
                digits[50:],
            ),
            *(
                base_text[rng.randrange(500) : rng.randrange(500, 1000)]
                + generate_text(rng, 5)
                for _ in range(20)
            ),
            *(
                f"{generate_text(rng, 15)} {frequent_text} {generate_text(rng, 15)}"
                for _ in range(40)
            ),
            *(digits[:period] * (900 // period) for period in (7, 68, 69, 70, 100)),
            *[base_text] * 20,
            "é" + digits[1:] + "ä",
            "ü" + digits[1:] + "ö",
            long_text + long_text[100_000:140_000],
        ]
    )
    actual = substrings.remove_repeated_substrings(documents(spark, texts))
    assert collect_by_id(actual) == expected_substring_dedup(texts, 100)


@pytest.mark.parametrize("length", [1, 9])
def test_short_windows_over_binary_alphabet_match_brute_force(
    spark, monkeypatch, as_if_large, length
):
    monkeypatch.setattr(substrings, "BLOCK_WINDOWS", 16)
    monkeypatch.setattr(substrings, "BIN_BYTES", 200)
    rng = Random(length)
    texts = assign_ids(
        "".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(25)
    )
    actual = substrings.remove_repeated_substrings(documents(spark, texts), length)
    assert collect_by_id(actual) == expected_substring_dedup(texts, length)


def test_report_matches_brute_force_on_sample(spark, sample):
    expected = {
        i: (
            i,
            size,
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for i, size, spans, deduplicated in expected_substring_dedup(
            read_texts(sample), 100
        ).values()
    }
    assert collect_by_id(repeated_substring_report(spark, sample)) == expected
