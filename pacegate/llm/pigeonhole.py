"""Hamming similarity join on 64-bit fingerprints, using the generalised pigeonhole principle.

Split the bits into m parts and assign each a threshold of -1 or more. If the thresholds sum to
``distance - m + 1``, two fingerprints within the distance are within the threshold in at least
one part (Qin et al., ICDE 2018). Thresholds are allocated per fingerprint, to probe a large radius
in sparse parts and skip dense ones. Cardinality estimates only guide that allocation: the result
is exact regardless of their accuracy.
"""

from dataclasses import dataclass
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bit_count, col, desc, lit, posexplode

from pacegate.llm.batches import concat_ranges
from pacegate.llm.tasks import Batches, map_batches

FINGERPRINT_BITS = 64

# Counts are estimated from exact histograms over groups of at most this many bits.
HISTOGRAM_BITS = 11

# Cost of one probe, measured in fingerprint comparisons: each probe is a shuffled and sorted row.
PROBE_COST = 30

# Index buckets with more entries are salted across tasks. Only the largest are tracked, which
# bounds the statistics sent to tasks; all other buckets are probed unsalted.
ENTRIES_PER_SALT = 500
MAX_CROWDED_BUCKETS = 50_000

PROBES_PER_BATCH = 500_000


def _to_signed_int(mask: int) -> int:
    return mask - (1 << FINGERPRINT_BITS) if mask >> (FINGERPRINT_BITS - 1) else mask


def _build_bit_mask(bits: list[int] | tuple[int, ...]) -> int:
    return _to_signed_int(sum(1 << bit for bit in bits))


def _gather_bits(fingerprints: np.ndarray, bits: list[int]) -> np.ndarray:
    """Extract the given bits of each fingerprint and pack them into a small integer."""
    return sum(
        ((fingerprints >> bit) & 1) << position for position, bit in enumerate(bits)
    )


def _build_flip_masks(bits: list[int], count: int) -> np.ndarray:
    """Return all masks that flip exactly ``count`` of the given bits."""
    return np.array(
        [_build_bit_mask(subset) for subset in combinations(bits, count)], np.int64
    )


def _hamming_ball_size(n_bits: int, radius: int) -> int:
    """Return the number of values within Hamming distance ``radius`` of a given value."""
    return sum(comb(n_bits, count) for count in range(radius + 1))


def choose_part_count(n_fingerprints: int, distance: int) -> int:
    """Return the cheapest part count for uniform data. Larger inputs get fewer, wider parts."""

    def estimate_cost(n_parts: int) -> float:
        width, (base_units, remainder) = FINGERPRINT_BITS // n_parts, divmod(
            distance + 1, n_parts
        )
        n_probes = sum(
            _hamming_ball_size(width, base_units - 1 + (part < remainder))
            for part in range(n_parts)
        )
        return n_probes * (PROBE_COST + n_fingerprints / 2**width)

    return min(range(1, min(distance + 1, FINGERPRINT_BITS) + 1), key=estimate_cost)


def compute_bit_correlations(
    fingerprints: DataFrame, n_fingerprints: int
) -> np.ndarray:
    """Compute absolute pairwise bit correlations over all fingerprints; 0 for a constant bit."""

    def count_cooccurrences(batches: Batches) -> Batches:
        counts = np.zeros((FINGERPRINT_BITS, FINGERPRINT_BITS))
        for batch in batches:
            bits = (
                (
                    batch["fingerprint"].to_numpy()[:, None]
                    >> np.arange(FINGERPRINT_BITS)
                )
                & 1
            ).astype(float)
            counts += bits.T @ bits
        yield pa.record_batch(
            {
                "cell": np.arange(FINGERPRINT_BITS * FINGERPRINT_BITS),
                "count": counts.ravel(),
            }
        )

    cells = map_batches(
        fingerprints.select("fingerprint"),
        count_cooccurrences,
        "cell BIGINT, count DOUBLE",
    )
    joint_probs = np.zeros((FINGERPRINT_BITS, FINGERPRINT_BITS))
    for cell, count in cells.groupBy("cell").sum("count").collect():
        joint_probs.flat[cell] = count / n_fingerprints
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    return np.abs(covariance) / np.outer(stddev, stddev)


def group_bits(correlations: np.ndarray, n_parts: int) -> list[list[int]]:
    """Split the bits into parts of nearly equal size, greedily adding the most correlated bit.

    Correlated bits cause bucket skew. Grouping them confines the skew to one part, which
    fingerprints in hot buckets can skip.
    """
    unassigned = list(range(FINGERPRINT_BITS))
    parts = []
    for remaining in range(n_parts, 0, -1):
        part: list[int] = []
        for _ in range(len(unassigned) // remaining):
            scores = correlations[np.ix_(unassigned, part or unassigned)].sum(axis=1)
            part.append(unassigned.pop(int(scores.argmax())))
        parts.append(part)
    return parts


def _split_histogram_bits(bits: list[int]) -> list[list[int]]:
    return [
        group.tolist()
        for group in np.array_split(bits, ceil(len(bits) / HISTOGRAM_BITS))
    ]


@dataclass(frozen=True)
class BitPartition:
    """A subset of fingerprint bits, with a histogram per bit group and its hot bucket sizes."""

    bits: list[int]
    histograms: list[np.ndarray]
    crowded_keys: np.ndarray
    crowded_sizes: np.ndarray

    def crowd(self, keys: np.ndarray) -> np.ndarray:
        """Return the bucket size for each hot key, and 0 for all other keys."""
        if not len(self.crowded_keys):
            return np.zeros(len(keys), np.int64)
        idx = np.searchsorted(self.crowded_keys, keys) % len(self.crowded_keys)
        return np.where(self.crowded_keys[idx] == keys, self.crowded_sizes[idx], 0)

    def salts(self, keys: np.ndarray) -> np.ndarray:
        """Return the number of salts for each key's bucket."""
        return self.crowd(keys) // ENTRIES_PER_SALT + 1

    def candidates(self, fingerprints: np.ndarray, distance: int) -> np.ndarray:
        """Estimate the candidate count per fingerprint and threshold, starting at threshold 0.

        Bit groups are assumed independent, so their distance distributions are convolved.
        """
        counts = np.zeros((len(fingerprints), distance + 1))
        counts[:, 0] = total = self.histograms[0].sum()
        for group, histogram in zip(_split_histogram_bits(self.bits), self.histograms):
            values = np.arange(len(histogram))
            bin_idx = _gather_bits(fingerprints, group)
            prev_counts = counts
            counts = np.zeros_like(counts)
            for radius in range(distance + 1):
                neighbours = values[:, None] ^ _build_flip_masks(
                    list(range(len(group))), radius
                )
                fraction = histogram[neighbours].sum(axis=1) / total
                counts[:, radius:] += (
                    prev_counts[:, : distance + 1 - radius] * fraction[bin_idx, None]
                )
        counts[:, 0] = np.maximum(
            counts[:, 0], self.crowd(fingerprints & _build_bit_mask(self.bits))
        )
        return counts.cumsum(axis=1)

    def costs(self, fingerprints: np.ndarray, distance: int) -> np.ndarray:
        """Estimate probe and verification cost per fingerprint and threshold, starting at -1."""
        n_probes = np.array(
            [
                _hamming_ball_size(len(self.bits), radius)
                for radius in range(distance + 1)
            ],
            float,
        )
        return np.pad(
            self.candidates(fingerprints, distance) + PROBE_COST * n_probes,
            ((0, 0), (1, 0)),
        )


def _count_bucket_sizes(fingerprints: DataFrame, groups: list[list[int]]) -> DataFrame:
    """Return (pos, col, count): the fingerprint count per bit group ``pos`` and value ``col``."""
    keys = [
        col("fingerprint").bitwiseAND(lit(_build_bit_mask(bits)).cast("long"))
        for bits in groups
    ]
    return fingerprints.select(posexplode(array(*keys))).groupBy("pos", "col").count()


def compute_part_statistics(
    fingerprints: DataFrame, parts: list[list[int]]
) -> list[BitPartition]:
    """Compute per-part histograms and hot buckets, bounded in size regardless of row count."""

    def collect_columns(bucket_sizes: DataFrame) -> np.ndarray:
        return np.array(sorted(bucket_sizes.collect()), np.int64).reshape(-1, 3).T

    groups = [group for bits in parts for group in _split_histogram_bits(bits)]
    group_ids, values, counts = collect_columns(
        _count_bucket_sizes(fingerprints, groups)
    )
    hot_buckets = _count_bucket_sizes(fingerprints, parts).filter(
        col("count") >= ENTRIES_PER_SALT
    )
    part_ids, keys, sizes = collect_columns(
        hot_buckets.orderBy(desc("count"), "pos", "col").limit(MAX_CROWDED_BUCKETS)
    )

    def build_histogram(group: list[int]) -> np.ndarray:
        in_group = group_ids == groups.index(group)
        return np.bincount(
            _gather_bits(values[in_group], group), counts[in_group], 1 << len(group)
        )

    return [
        BitPartition(
            bits,
            [*map(build_histogram, _split_histogram_bits(bits))],
            keys[part_ids == i],
            sizes[part_ids == i],
        )
        for i, bits in enumerate(parts)
    ]


def allocate_thresholds(costs: list[np.ndarray]) -> np.ndarray:
    """Find the minimum-cost thresholds per part and fingerprint by dynamic programming over parts.

    ``costs[part][fingerprint, units]`` is the cost of threshold ``units - 1``. Each fingerprint's
    units must sum to the index of the last column.
    """
    n_fingerprints, width = costs[0].shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        totals = np.full((n_fingerprints, width, width), np.inf)
        for units in range(width):
            totals[:, units:, units] = min_costs[:, : width - units] + cost[:, [units]]
        min_costs = totals.min(axis=2)
        choices.append(totals.argmin(axis=2))

    remaining = np.full(n_fingerprints, width - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[np.arange(n_fingerprints), remaining])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


def _build_keyed_batch(
    part: int, keys: np.ndarray, salts: np.ndarray, fingerprints: np.ndarray
) -> pa.RecordBatch:
    columns = [
        np.full(len(keys), part, np.int32),
        keys,
        salts.astype(np.int32),
        fingerprints,
    ]
    return pa.record_batch(columns, names=["part", "key", "salt", "fingerprint"])


def _generate_index_entries(
    fingerprints: np.ndarray, parts: list[BitPartition]
) -> Batches:
    for part_id, part in enumerate(parts):
        keys = fingerprints & _build_bit_mask(part.bits)
        salt_hashes = fingerprints % 1_000_000_007
        yield _build_keyed_batch(
            part_id, keys, salt_hashes % part.salts(keys), fingerprints
        )


def _generate_probes(
    fingerprints: np.ndarray, parts: list[BitPartition], distance: int
) -> Batches:
    thresholds = allocate_thresholds(
        [part.costs(fingerprints, distance) for part in parts]
    )
    for part_id, (part, threshold) in enumerate(zip(parts, thresholds)):
        for radius in range(threshold.max(initial=-1) + 1):
            flip_masks = _build_flip_masks(part.bits, radius)
            queries = fingerprints[threshold >= radius]
            for chunk in np.array_split(
                queries, len(queries) * len(flip_masks) // PROBES_PER_BATCH + 1
            ):
                keys = (
                    (chunk & _build_bit_mask(part.bits))[:, None] ^ flip_masks
                ).ravel()
                n_salts = part.salts(keys)
                salts = concat_ranges(np.zeros_like(n_salts), n_salts)
                replicated_queries = chunk.repeat(len(flip_masks)).repeat(n_salts)
                yield _build_keyed_batch(
                    part_id, keys.repeat(n_salts), salts, replicated_queries
                )


def find_hamming_neighbours(
    fingerprints: DataFrame, distance: int, n_parts: int | None = None
) -> DataFrame:
    """Return one (node, neighbour) row per pair of ``fingerprint`` values within ``distance``.

    Values must be distinct and non-null, and are scanned several times. Each fingerprint has a
    bounded number of neighbours (2,080 within two bits), so output size is linear in the input.
    """
    n_fingerprints = fingerprints.count()
    if not n_fingerprints:
        return fingerprints.select("fingerprint", "fingerprint").toDF(
            "node", "neighbour"
        )
    correlations = compute_bit_correlations(fingerprints, n_fingerprints)
    part_bits = group_bits(
        correlations, n_parts or choose_part_count(n_fingerprints, distance)
    )
    parts = compute_part_statistics(fingerprints, part_bits)

    def generate_index_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield from _generate_index_entries(batch["fingerprint"].to_numpy(), parts)

    def generate_probe_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield from _generate_probes(
                batch["fingerprint"].to_numpy(), parts, distance
            )

    values = fingerprints.select("fingerprint")
    schema = "part INT, key BIGINT, salt INT, fingerprint BIGINT"
    index = map_batches(values, generate_index_batches, schema).withColumnRenamed(
        "fingerprint", "neighbour"
    )
    probes = map_batches(values, generate_probe_batches, schema).withColumnRenamed(
        "fingerprint", "node"
    )
    node = col("node")
    neighbour = col("neighbour")
    is_match = (node < neighbour) & (bit_count(node.bitwiseXOR(neighbour)) <= distance)
    candidates = probes.join(index, ["part", "key", "salt"])
    return candidates.filter(is_match).select("node", "neighbour").distinct()
