"""Search all earlier occurrences of a frequent seed without all-pairs alignment.

Each occurrence is a row of word hashes centred on the seed. Two bounds, on shared bigrams and on
longest common subsequence (LCS) length, prune only pairs that cannot form a matching passage.
The remaining pairs are aligned.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import pairwise, product

import numpy as np
import pyarrow as pa

from pacegate.llm import chaining
from pacegate.llm.batches import changes, argsort_by_columns, concat_ranges

# Context words on each side of the seed: one per bit of a 64-bit mask.
CONTEXT_WORDS = 64

POSTINGS_PER_STEP = 1 << 20
PAIRS_PER_STEP = 1 << 13
PROBES_PER_STEP = 1 << 7
PROBES_PER_GRID = 1 << 5
MAX_TABLE_BITS = 22

_BIT_MASKS = np.uint64(1) << np.arange(CONTEXT_WORDS, dtype=np.uint64)
_CONTEXT_SLICES = slice(CONTEXT_WORDS - 1, None, -1), slice(-CONTEXT_WORDS, None)


def _hash_bigrams(rows: np.ndarray) -> np.ndarray:
    """Hash every word bigram in each row."""
    return (rows[:, :-1] * np.uint32(0x9E3779B1) + rows[:, 1:]) * np.uint32(0x85EBCA6B)


def _may_contain_bigrams(
    bigrams: np.ndarray,
    cutoffs: np.ndarray,
    indexed_bigrams: np.ndarray,
    ranks: np.ndarray,
) -> np.ndarray:
    """Return whether each bigram may occur in an indexed row ranked below its own row's cutoff."""
    bits = min(indexed_bigrams.size.bit_length() + 3, MAX_TABLE_BITS)
    min_ranks = np.full(1 << bits, cutoffs.max(), np.int32)
    shift = np.uint32(32 - bits)
    ranks = np.repeat(ranks.astype(np.int32), indexed_bigrams.shape[1])
    np.minimum.at(min_ranks, (indexed_bigrams.ravel() >> shift).astype(np.intp), ranks)
    return min_ranks.take(bigrams >> shift) < cutoffs.astype(np.int32)[:, None]


def _find_candidate_pairs(
    rows: np.ndarray,
    probes: np.ndarray,
    sources: np.ndarray,
    cutoffs: np.ndarray,
    min_bigrams: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (probe, source) pairs that may share at least ``min_bigrams`` bigrams.

    Only source rows below a probe's cutoff are considered. Rows that share too few bigrams with
    all other rows combined are excluded from the inverted index. A probe's most frequent bigrams
    (fewer than ``min_bigrams``) are assumed to match rather than looked up, and a bigram repeated
    within a probe is looked up once.
    """
    if not len(probes) or not len(sources):
        return
    probe_bigrams = _hash_bigrams(rows[probes])
    source_bigrams = _hash_bigrams(rows[sources])
    in_sources = _may_contain_bigrams(
        probe_bigrams, cutoffs[probes], source_bigrams, sources
    )
    if not (is_candidate := in_sources.sum(axis=1) >= min_bigrams).any():
        return
    probes = probes[is_candidate]
    probe_bigrams = probe_bigrams[is_candidate]
    in_sources = in_sources[is_candidate]
    in_probes = _may_contain_bigrams(
        source_bigrams, -sources, probe_bigrams, -cutoffs[probes]
    )
    in_probes[in_probes.sum(axis=1) < min_bigrams] = False
    positions = np.flatnonzero(in_probes)
    index = np.sort(
        source_bigrams.take(positions).astype(np.int64) << 32
        | sources[positions // source_bigrams.shape[1]]
    )
    index = index[changes(index)]
    for start in range(
        0, len(probes), batch_size := POSTINGS_PER_STEP // rows.shape[1]
    ):
        batch = probes[start : start + batch_size]
        bigrams = probe_bigrams[start : start + batch_size]
        positions = np.flatnonzero(in_sources[start : start + batch_size])
        lookup_keys = np.sort(
            bigrams.take(positions).astype(np.int64) << 32 | positions
        )
        lookup_keys -= (positions := lookup_keys & 0xFFFFFFFF)
        row_indices = positions // bigrams.shape[1]
        posting_starts, posting_counts, term_freqs = np.zeros(
            (3, *bigrams.shape), np.int64
        )
        posting_starts.put(positions, np.searchsorted(index, lookup_keys))
        posting_counts.put(
            positions, np.searchsorted(index, lookup_keys | cutoffs[batch][row_indices])
        )
        posting_counts -= posting_starts
        run_starts = np.flatnonzero(changes(lookup_keys | row_indices))
        term_freqs.put(
            positions[run_starts], np.diff(run_starts, append=len(positions))
        )
        nth_largest = np.sort(posting_counts)[
            :, -min(min_bigrams, posting_counts.shape[1])
        ]
        is_frequent = (
            posting_counts
            > np.maximum(nth_largest, posting_counts.max(axis=1) // 32)[:, None]
        )
        posting_counts[is_frequent | (term_freqs == 0)] = 0
        n_required = min_bigrams - is_frequent.sum(axis=1)
        total_postings = posting_counts.sum(axis=1)
        split_points = np.flatnonzero(
            changes(np.cumsum(total_postings) // POSTINGS_PER_STEP)
        )
        for low, high in pairwise([*split_points, len(batch)]):
            n_hits = posting_counts[low:high].ravel()
            hits = (
                index[concat_ranges(posting_starts[low:high].ravel(), n_hits)]
                & 0xFFFFFFFF
            ) << 16
            hits |= np.repeat(
                np.arange(low, high)[:, None] << 48 | term_freqs[low:high], n_hits
            )
            hits.sort()
            run_starts = np.flatnonzero(changes(hits >> 16))
            hits, n_shared = hits[run_starts] >> 16, np.add.reduceat(
                hits & 0xFFFF, run_starts
            )
            if len(hits := hits[n_shared >= n_required[hits >> 32]]):
                yield batch[hits >> 32], hits & 0xFFFFFFFF


def _encode_words(rows: np.ndarray) -> np.ndarray:
    """Dictionary-encode words as dense ids from 0, so they can index a lookup table."""
    return (
        pa.array(rows.ravel())
        .dictionary_encode()
        .indices.to_numpy()
        .reshape(rows.shape)
    )


def _build_match_tables(probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a word-id-to-slot lookup and a bitmask of word positions per (slot, probe).

    Words absent from the probes map to slot 0, whose masks are empty. The lookup's last entry
    covers all larger word ids.
    """
    vocabulary, inverse = np.unique(probes, return_inverse=True)
    slot_by_word = np.zeros(vocabulary[-1] + 2, np.uint16)
    slot_by_word[vocabulary] = np.arange(len(vocabulary)) + 1
    tables = np.zeros((len(vocabulary) + 1, len(probes)), np.uint64)
    flat_indices = (inverse.reshape(probes.shape) + 1) * len(probes) + np.arange(
        len(probes)
    )[:, None]
    np.add.at(tables.ravel(), flat_indices.ravel(), np.tile(_BIT_MASKS, len(probes)))
    return slot_by_word, tables


def _iter_match_masks(
    context: np.ndarray, probes: np.ndarray, sources: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, for each encoded source word, a bitmask of its positions in the paired probe row."""
    is_new_probe = changes(probes)
    (slot_by_word, tables), probe_indices = (
        _build_match_tables(context[probes[is_new_probe]]),
        np.cumsum(is_new_probe) - 1,
    )
    slots = slot_by_word.take(context[sources], mode="clip").T
    width = np.intp(tables.shape[1])
    return (tables.take(slot * width + probe_indices) for slot in slots)


def _compute_lcs_lengths(masks: Iterable[np.ndarray], n_pairs: int) -> np.ndarray:
    """Compute each pair's LCS length for prefixes of 0 to ``CONTEXT_WORDS`` words (Hyyrö 2004)."""
    unmatched = np.full(n_pairs, ~np.uint64(0))
    n_unmatched = np.zeros((CONTEXT_WORDS + 1, n_pairs), np.uint8)
    scratch = np.empty_like(unmatched)
    for k, matched in enumerate(masks, 1):
        matched &= unmatched
        np.add(unmatched, matched, out=scratch)
        unmatched -= matched
        unmatched |= scratch
        np.bitwise_count(
            np.left_shift(unmatched, np.uint64(CONTEXT_WORDS - k), out=scratch),
            out=n_unmatched[k],
        )
    return np.arange(CONTEXT_WORDS + 1, dtype=np.uint8)[:, None] - n_unmatched


def _may_reach_min_matches(
    left_lcs: np.ndarray,
    right_lcs: np.ndarray,
    core_length: np.ndarray | int,
    thresholds: tuple,
) -> np.ndarray:
    """Return whether each pair may reach the minimum match count.

    Each side is extended as far as the core and the other side's best score can offset its edits.
    """
    (min_words, min_similarity, _), scale = thresholds, np.int16(128)
    costs = (np.arange(CONTEXT_WORDS + 1)[:, None] * min_similarity * scale).astype(
        np.int16
    )
    scores = [lcs * scale - costs for lcs in (left_lcs, right_lcs)]
    core_score = (
        np.ceil(core_length * (1 - min_similarity) * scale + 1)
        .clip(0, CONTEXT_WORDS * scale)
        .astype(np.int16)
    )
    max_matches = (
        (lcs * (score >= -(other_score.max(axis=0) + core_score))).max(axis=0)
        for lcs, score, other_score in zip((left_lcs, right_lcs), scores, scores[::-1])
    )
    return sum(max_matches).astype(np.int64) + core_length >= min_words


def _compute_match_bounds(
    left_lcs: np.ndarray,
    right_lcs: np.ndarray,
    core_length: np.ndarray | int,
    thresholds: tuple,
) -> np.ndarray:
    """Compute an LCS-based upper bound on matches around each core; 0 if no passage is possible."""
    (min_words, min_similarity, _), bounds = thresholds, np.zeros(
        left_lcs.shape[1], np.int64
    )
    if not len(
        candidates := np.flatnonzero(
            _may_reach_min_matches(left_lcs, right_lcs, core_length, thresholds)
        )
    ):
        return bounds
    left_lcs = left_lcs.take(candidates, axis=1)
    right_lcs = right_lcs.take(candidates, axis=1)
    core_length = core_length[candidates] if np.ndim(core_length) else core_length
    lengths = np.arange(2 * CONTEXT_WORDS + 1)[:, None] + core_length
    n_required = (
        np.maximum(np.ceil(lengths * min_similarity - 1e-9), min_words) - core_length
    )
    max_matches = np.zeros((len(lengths), len(candidates)), np.uint8)
    for k in range(CONTEXT_WORDS + 1):
        np.maximum(
            max_matches[k : k + CONTEXT_WORDS + 1],
            left_lcs[k] + right_lcs,
            out=max_matches[k : k + CONTEXT_WORDS + 1],
        )
    is_feasible = max_matches >= n_required.clip(0, 255).astype(np.uint8)
    bounds[candidates] = (max_matches * is_feasible).max(
        axis=0
    ) + core_length * is_feasible.any(axis=0)
    return bounds


def _compute_grid_bounds(
    rows: np.ndarray, probes: np.ndarray, sources: np.ndarray, thresholds: tuple
) -> np.ndarray:
    """Compute match bounds for all (source, probe) pairs, sharing word lookups across probes."""
    contexts = [
        (rows[:, side], *_build_match_tables(rows[probes, side]))
        for side in _CONTEXT_SLICES
    ]

    def compute_context_lcs(
        context: np.ndarray, slot_by_word: np.ndarray, tables: np.ndarray
    ) -> np.ndarray:
        masks = (
            tables.take(slot, axis=0).ravel()
            for slot in slot_by_word.take(context, mode="clip").T
        )
        return _compute_lcs_lengths(masks, len(context) * len(probes))

    bounds = []
    for batch in np.array_split(
        sources, len(sources) * len(probes) // PAIRS_PER_STEP + 1
    ):
        left_lcs, right_lcs = (
            compute_context_lcs(context[batch], *tables)
            for context, *tables in contexts
        )
        bounds.append(
            _compute_match_bounds(
                left_lcs, right_lcs, rows.shape[1] - 2 * CONTEXT_WORDS, thresholds
            )
        )
    return np.concatenate(bounds).reshape(len(sources), len(probes))


def _compute_pair_bounds(
    rows: np.ndarray, probes: np.ndarray, sources: np.ndarray, thresholds: tuple
) -> np.ndarray:
    """Compute each pair's upper bound on matches through the seed; 0 if no passage is possible.

    Probes with many, mostly overlapping, candidate sources are evaluated as a dense grid.
    """
    bounds = np.full(len(probes), -1)
    probe_indices = np.cumsum(changes(probes)) - 1
    dense_pairs = np.flatnonzero(
        (np.bincount(probe_indices) * PROBES_PER_GRID >= PAIRS_PER_STEP)[probe_indices]
    )
    grid_ids, grid_columns = np.divmod(
        np.cumsum(changes(probes[dense_pairs])) - 1, PROBES_PER_GRID
    )
    for low, high in pairwise([*np.flatnonzero(changes(grid_ids)), len(dense_pairs)]):
        batch, columns = dense_pairs[low:high], grid_columns[low:high]
        grid_probes = probes[batch[changes(columns)]]
        is_source = np.bincount(sources[batch]) > 0
        if len(grid_probes) * is_source.sum() <= 3 * len(batch):
            grid_bounds = _compute_grid_bounds(
                rows, grid_probes, np.flatnonzero(is_source), thresholds
            )
            bounds[batch] = grid_bounds[
                np.cumsum(is_source)[sources[batch]] - 1, columns
            ]

    remaining = np.flatnonzero(bounds < 0)
    is_batch_start = changes(np.cumsum(changes(probes[remaining])) // PROBES_PER_STEP)
    is_batch_start[::PAIRS_PER_STEP] = True
    for batch in np.split(remaining, np.flatnonzero(is_batch_start))[1:]:
        left_lcs, right_lcs = (
            _compute_lcs_lengths(
                _iter_match_masks(rows[:, side], probes[batch], sources[batch]),
                len(batch),
            )
            for side in _CONTEXT_SLICES
        )
        bounds[batch] = _compute_match_bounds(
            left_lcs, right_lcs, rows.shape[1] - 2 * CONTEXT_WORDS, thresholds
        )
    return bounds


def may_extend(
    words: np.ndarray,
    source: np.ndarray,
    cores: np.ndarray,
    thresholds: tuple[int, float, int],
) -> np.ndarray:
    """Return whether each core alignment may extend into a matching passage.

    The result is False only where ``chaining.align`` finds no passage. Each row of ``cores`` holds
    start and end offsets in the hashed ``words``, followed by those in ``source``. A core whose
    alignment may continue beyond ``CONTEXT_WORDS`` words on either side is never pruned.
    """
    _, min_similarity, max_edits = thresholds
    edit_budget = max(
        max_edits, CONTEXT_WORDS * (1 - min_similarity) + chaining.PATIENCE
    )
    result = np.zeros(len(cores), bool)
    context_offsets = np.arange(CONTEXT_WORDS)

    def compute_context_lcs(
        positions: np.ndarray, source_positions: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        context = words.take(positions[:, None] + offsets, mode="clip")
        source_context = source.take(source_positions + offsets[:, None], mode="clip")
        masks = (
            np.packbits(context == word[:, None], bitorder="little").view("<u8")
            for word in source_context
        )
        return _compute_lcs_lengths(masks, len(positions))

    for low in range(0, len(cores), PAIRS_PER_STEP):
        start, end, source_start, source_end = cores[low : low + PAIRS_PER_STEP].T
        left_lcs = compute_context_lcs(start, source_start, -1 - context_offsets)
        right_lcs = compute_context_lcs(end, source_end, context_offsets)
        bounds = _compute_match_bounds(
            left_lcs,
            right_lcs,
            np.maximum(end - start, source_end - source_start),
            thresholds,
        )
        may_exceed_context = (
            np.maximum(left_lcs[-1], right_lcs[-1]) >= CONTEXT_WORDS - edit_budget
        )
        result[low : low + PAIRS_PER_STEP] = (bounds > 0) | may_exceed_context
    return result


def _verify_sources(
    rows: np.ndarray, probe: int, sources: np.ndarray, thresholds: tuple
) -> Iterator[int]:
    """Yield the first source that aligns, and later aligned ones whose exact match ends past it."""
    words = rows[probe].tolist()
    seed = chaining.Anchor(
        CONTEXT_WORDS, CONTEXT_WORDS, rows.shape[1] - 2 * CONTEXT_WORDS
    )
    in_exact_match = np.logical_and.accumulate(
        rows[sources, CONTEXT_WORDS:] == rows[probe, CONTEXT_WORDS:], axis=1
    )
    covered_end = 0
    for source, match_end in zip(
        sources.tolist(), (CONTEXT_WORDS + in_exact_match.sum(axis=1)).tolist()
    ):
        if match_end > covered_end:
            for alignment in chaining.align(
                [seed], words, rows[source].tolist(), *thresholds
            ):
                covered_end = alignment.end
                yield source


def find_passage_pairs(
    rows: np.ndarray,
    doc_ids: np.ndarray,
    is_probe: np.ndarray,
    follows_probe: np.ndarray,
    thresholds: tuple[int, float, int],
    common_prev_word: int = -1,
) -> Iterator[tuple[int, int]]:
    """Yield (probe, source) row pairs that share a passage through their seed.

    Rows must be sorted by document, and sources always come from earlier documents.
    ``thresholds`` are passed to ``chaining.align``. A row that follows a probed seed can skip
    sources with the same preceding word, since that seed covers them. This shortcut applies to
    ``common_prev_word`` or, if it is negative, to the most frequent preceding word in these rows.
    Duplicate rows within a document are searched once.
    """
    cutoffs = np.searchsorted(doc_ids, doc_ids)
    min_bigrams = chaining.min_shared_bigrams(*thresholds[:2])
    if common_prev_word < 0:
        prev_words, counts = np.unique(rows[:, CONTEXT_WORDS - 1], return_counts=True)
        common_prev_word = prev_words[counts.argmax()]
    has_common_prev = rows[:, CONTEXT_WORDS - 1] == common_prev_word
    is_continuation = has_common_prev & follows_probe
    get_encoded_rows = cache(lambda: _encode_words(rows))
    for probes, sources in (
        (np.flatnonzero(is_probe & is_continuation), np.flatnonzero(~has_common_prev)),
        (np.flatnonzero(is_probe & ~is_continuation), np.arange(len(rows))),
    ):
        probe_groups = defaultdict(list)
        for probe, cutoff in zip(probes.tolist(), cutoffs[probes].tolist()):
            probe_groups[cutoff, rows[probe].tobytes()].append(probe)
        duplicates = {group[0]: group for group in probe_groups.values()}
        for pair_probes, pair_sources in _find_candidate_pairs(
            rows, np.array([*duplicates]), sources, cutoffs, max(min_bigrams, 1)
        ):
            bounds = _compute_pair_bounds(
                get_encoded_rows(), pair_probes, pair_sources, thresholds
            )
            order = np.flatnonzero(bounds)
            order = order[argsort_by_columns(pair_probes[order], -bounds[order], order)]
            for group in np.split(order, np.flatnonzero(changes(pair_probes[order])))[
                1:
            ]:
                probe = pair_probes[group[0]]
                yield from product(
                    duplicates[probe],
                    _verify_sources(rows, probe, pair_sources[group], thresholds),
                )
