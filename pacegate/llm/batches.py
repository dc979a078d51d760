"""Utilities to flatten Arrow text batches to bytes and compute rolling hashes and minimizers."""

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd constants with well mixed bits: the base of the rolling hash, and its final multiplier.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``target_bytes`` of a column, or one oversized value."""
    for batch in batches:
        if batch.num_rows:
            end_offsets = np.cumsum(
                pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
            )
            split_points = np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1
            for start, end in pairwise([0, *split_points.tolist(), batch.num_rows]):
                yield batch.slice(start, end - start)


def flatten_strings(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes and their offsets, from 0 to the total length."""
    binary = values.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    offsets = np.cumsum(counts) - counts
    return np.repeat(starts - offsets, counts) + np.arange(counts.sum())


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each distinct value, in ascending order."""
    order = np.argsort(values)
    return np.sort(np.minimum.reduceat(order, np.flatnonzero(changes(values[order]))))


def _ranks(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    ranks = np.empty(len(values), np.int64)
    ranks[order] = np.cumsum(changes(values[order])) - 1
    return ranks


def argsort_by_columns(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that sort rows by integer columns, left to right. The sort is unstable.

    The columns are packed into one integer key, which is several times faster to sort.
    """
    keys = np.zeros(len(columns[0]), np.int64)
    key_range = 1
    if not len(keys):
        return keys
    for column in map(np.ascontiguousarray, columns):
        min_value = column.min()
        if (span := int(column.max()) - int(min_value) + 1) >> 31:
            column = _ranks(column)
            min_value = 0
            span = len(keys)
        if key_range * span >> 63:
            keys, key_range = _ranks(keys), len(keys)
        keys = keys * span + (column - min_value).astype(np.int64)
        key_range = key_range * span
    return np.argsort(keys)


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    return np.cumprod(np.full(1 << bits, base, np.uint64))


class RollingHash:
    """A 64-bit polynomial hash over arbitrary subarrays. Equal subarrays have equal hashes."""

    def __init__(self, values: np.ndarray) -> None:
        bits = max(len(values).bit_length(), 20)
        self._inverses = _powers(pow(_HASH_BASE, -1, 1 << 64), bits)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.multiply(
            values, _powers(_HASH_BASE, bits)[: len(values)], out=self._sums[1:]
        )
        np.cumsum(self._sums, out=self._sums)

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the hash of each subarray ``[start, end)``."""
        hashes = self._sums[ends] - self._sums[starts]
        hashes *= self._inverses[starts]
        hashes ^= hashes >> np.uint64(31)
        hashes *= _MIX_MULTIPLIER
        return hashes

    def sliding(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of ``length``, indexed by start position."""
        n_windows = max(len(self._sums) - length, 0)
        return self.between(slice(0, n_windows), slice(length, length + n_windows))


def minimizers(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, taking the leftmost on ties.

    Selection depends only on the window's hashes, so equal windows select the same minimizer
    (Schleimer, Wilkerson and Aiken, SIGMOD 2003). Hashes are compared on their upper 32 bits; the
    lower 32 bits are replaced by the index.
    """
    index_mask = np.uint64(0xFFFFFFFF)
    minima = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return (minima & index_mask).view(np.int64)
