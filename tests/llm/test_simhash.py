from itertools import combinations, product
from random import Random

import numpy as np
import pytest
import xxhash

from pacegate.llm import pigeonhole
from pacegate.llm.queries import near_copy_report
from pacegate.llm.simhash import near_copy_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    lower,
    assign_ids,
    generate_words,
    read_texts,
    table,
    words,
)


def simhash(text):
    doc_words = words(lower(text))
    shingles = [
        " ".join(doc_words[i : i + 3])
        for i in range(max(len(doc_words) - 2, bool(doc_words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def expected_groups(texts, distance=2):
    fingerprints = {i: simhash(text) for i, text in texts.items()}
    components = {i: {i} for i in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance and components[
            a
        ] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {i: (fingerprints[i], min(components[i])) for i in fingerprints}


def signed(value):
    return value - (value >> 63 << 64)


def test_groups_near_duplicates_transitively(spark, as_if_large):
    rng = Random(1)
    current_words = generate_words(rng, 400)
    versions = []
    for _ in range(40):
        current_words[rng.randrange(400)] = "changed"
        versions.append(" ".join(current_words))
    rng.shuffle(versions)
    texts = assign_ids(
        [
            *versions,
            *EDGE_CASE_TEXTS,
            *[versions[0].upper()] * 30,
            " ".join(generate_words(rng, 50_000)),
        ]
    )
    expected = expected_groups(texts)
    actual = collect_by_id(near_copy_groups(documents(spark, texts)))
    assert {
        i: (row.fingerprint % 2**64, row.component_id) for i, row in actual.items()
    } == expected
    assert any(
        (fingerprint ^ expected[root_id][0]).bit_count() > 2
        for fingerprint, root_id in expected.values()
    )


def test_report_matches_brute_force_on_sample(spark, sample):
    expected = {
        i: (i, f"{fingerprint:016x}", root_id)
        for i, (fingerprint, root_id) in expected_groups(read_texts(sample)).items()
    }
    assert collect_by_id(near_copy_report(spark, sample)) == expected


@pytest.mark.parametrize(
    ("distance", "n_parts"), [(2, None), (2, 2), (3, 4), (1, 1), (0, None)]
)
def test_hamming_search_is_exact_for_skewed_and_uniform_fingerprints(
    spark, monkeypatch, distance, n_parts
):
    monkeypatch.setattr(pigeonhole, "MAX_CROWDED_BUCKETS", 1)
    rng = Random(distance)
    centre = rng.getrandbits(64)

    def flip_random_bits(value, bits):
        return value ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4)))

    uniform_values = [rng.getrandbits(64) for _ in range(100)]
    values = {flip_random_bits(centre, range(44, 64)) for _ in range(1500)} | {
        0,
        2**64 - 1,
        2**63,
    }
    values |= {flip_random_bits(value, range(64)) for value in uniform_values * 3}
    fingerprints = sorted(map(signed, values))
    edges = pigeonhole.find_hamming_neighbours(
        table(spark, "fingerprint BIGINT", [*zip(fingerprints)]), distance, n_parts
    )
    expected = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    assert sorted(map(tuple, edges.collect())) == expected


def test_thresholds_minimize_cost_without_false_negatives():
    rng = np.random.default_rng(1)
    costs = [
        np.pad(rng.exponential(size=(50, 4)).cumsum(1), ((0, 0), (1, 0)))
        for _ in range(3)
    ]
    thresholds = pigeonhole.allocate_thresholds(costs)
    assert (thresholds.sum(axis=0) == 3 - 3 + 1).all()
    for row, row_thresholds in enumerate(thresholds.T):
        allocations = [
            units for units in product(range(5), repeat=3) if sum(units) == 4
        ]
        best_allocation = min(
            allocations, key=lambda units: sum(c[row, u] for c, u in zip(costs, units))
        )
        assert tuple(row_thresholds + 1) == best_allocation


def test_correlated_bits_are_grouped_and_skipped_for_skewed_fingerprints(spark):
    rng = Random(2)
    correlated_bits = list(range(1, 64, 3))
    mask = sum(1 << bit for bit in correlated_bits)
    values = [
        signed(rng.getrandbits(64) & ~mask | rng.choice([0, mask])) for _ in range(4000)
    ]
    fingerprints = table(spark, "fingerprint BIGINT", [*zip(values)])
    bit_groups = pigeonhole.group_bits(
        pigeonhole.compute_bit_correlations(fingerprints, len(values)), 3
    )
    assert sorted(bit_groups[0]) == correlated_bits and sorted(
        sum(bit_groups, [])
    ) == list(range(64))

    part_stats = pigeonhole.compute_part_statistics(fingerprints, bit_groups)
    thresholds = pigeonhole.allocate_thresholds(
        [stats.costs(np.array(values), 2) for stats in part_stats]
    )
    assert (thresholds[0] == -1).all() and (thresholds[1:].sum(axis=0) == 1).all()


def test_part_count_decreases_with_corpus_size():
    assert [
        pigeonhole.choose_part_count(10**power, 2) for power in (3, 7, 10, 14)
    ] == [3, 3, 2, 1]
