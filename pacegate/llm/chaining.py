"""Colinear chaining of the seeds shared by two texts, and word-level alignment of the chains."""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import islice, pairwise, product
from math import ceil, inf
from typing import NamedTuple

# Extension stops after PATIENCE consecutive edits without a better score, or after MAX_EXTENSION
# words. Any similar span beyond that has its own seeds.
PATIENCE = 5
MAX_EXTENSION = 256


class Anchor(NamedTuple):
    """An exact match between words at ``start`` in a text and ``source_start`` in its source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class Alignment(NamedTuple):
    """A text span aligned to a source span, with the number of word-level edits between them."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def length(self) -> int:
        return max(self.end - self.start, self.source_end - self.source_start)

    @property
    def matches(self) -> int:
        return self.length - self.edits

    @property
    def similarity(self) -> float:
        return self.matches / self.length


class PrefixMaxTree:
    """A Fenwick tree for prefix maximum queries over (score, anchor index) entries."""

    def __init__(self, size: int) -> None:
        self._nodes = [(-inf, -1)] * (size + 1)

    def offer(self, position: int, entry: tuple[float, int]) -> None:
        """Update the maximum at a 1-based position with ``entry``."""
        while position < len(self._nodes) and self._nodes[position] < entry:
            self._nodes[position] = entry
            position += position & -position

    def best(self, position: int) -> tuple[float, int]:
        """Return the maximum entry at positions 1 through ``position``."""
        max_entry = (-inf, -1)
        while position:
            max_entry = max(max_entry, self._nodes[position])
            position &= position - 1
        return max_entry


def prune_anchors(anchors: list[Anchor], min_length: int) -> list[Anchor]:
    """Drop anchors made redundant by a minimal cover of anchors of at least ``min_length`` words.

    Periodic text matches its source once per period, each time on a different diagonal.
    """
    cover: list[Anchor] = []
    ends = [0, 0]
    for anchor in anchors:
        start, _, length = anchor
        if length >= min_length and start + length > ends[-1]:
            while cover and (start <= ends[-2] or start <= cover[-1].start):
                del cover[-1], ends[-1]
            cover.append(anchor)
            ends.append(start + length)
    starts = [anchor.start for anchor in cover]

    def is_covered(start: int, end: int) -> bool:
        while (
            start < end
            and (covered_end := ends[bisect_right(starts, start) + 1]) > start
        ):
            start = covered_end
        return start >= end

    short_anchors = (anchor for anchor in anchors if anchor.length < min_length)
    return sorted(
        [*cover, *(a for a in short_anchors if not is_covered(a.start, a.end))]
    )


def chain_anchors(anchors: list[Anchor], gap_cost: float) -> Iterator[list[Anchor]]:
    """Group anchors, sorted by start, into colinear chains, yielding the highest-scoring first.

    A chain's score is its total anchor length minus ``gap_cost`` for each word skipped in either
    text. That cost separates into one term for the earlier anchor and one for the later, so the
    best predecessor is a prefix maximum over source positions, found in logarithmic time
    (Abouelhoda and Ohlebusch, J. Discrete Algorithms 2005).
    """
    if len(anchors) == 1:
        yield anchors
        return
    source_ends = sorted({anchor.source_end for anchor in anchors})
    pending = sorted(range(len(anchors)), key=lambda i: -anchors[i].end)
    tree = PrefixMaxTree(len(source_ends))
    scores = []
    predecessors = []
    for anchor in anchors:
        while anchors[pending[-1]].end <= anchor.start:
            candidate = anchors[i := pending.pop()]
            priority = scores[i] + gap_cost * (candidate.end + candidate.source_end)
            tree.offer(bisect_right(source_ends, candidate.source_end), (priority, i))
        priority, i = tree.best(bisect_right(source_ends, anchor.source_start))
        gain = priority - gap_cost * (anchor.start + anchor.source_start)
        scores.append(anchor.length + max(gain, 0))
        predecessors.append(i if gain > 0 else -1)

    visited = {-1}
    for i in sorted(range(len(anchors)), key=lambda i: -scores[i]):
        chain = []
        while i not in visited:
            visited.add(i)
            chain.append(anchors[i])
            i = predecessors[i]
        if chain:
            yield chain[::-1]


def _iter_wavefronts(words: Sequence, source: Sequence) -> Iterator[dict[int, int]]:
    """Yield the furthest offset in ``words`` per diagonal for 0, 1, 2, ... edits (Ukkonen 1985)."""
    wavefront = {0: 0}
    n_words = len(words)
    n_source = len(source)
    while True:
        for diagonal, pos in wavefront.items():
            while (
                pos < n_words
                and pos + diagonal < n_source
                and words[pos] == source[pos + diagonal]
            ):
                pos += 1
            wavefront[diagonal] = pos
        yield wavefront
        next_wavefront = dict(wavefront)
        for diagonal, pos in wavefront.items():
            has_source = pos + diagonal < n_source
            if pos < n_words:
                if has_source and next_wavefront[diagonal] <= pos:
                    next_wavefront[diagonal] = pos + 1
                if next_wavefront.get(diagonal - 1, -1) <= pos:
                    next_wavefront[diagonal - 1] = pos + 1
            if has_source and next_wavefront.get(diagonal + 1, -1) < pos:
                next_wavefront[diagonal + 1] = pos
        wavefront = next_wavefront


def edit_distance(words: Sequence, source: Sequence, max_edits: int) -> float:
    """Return the word-level Levenshtein distance, or infinity if it exceeds ``max_edits``."""
    n_shared = sum(map(set(source).__contains__, words))
    if (lower_bound := max(len(words), len(source)) - n_shared) > max_edits:
        return inf
    if not n_shared:
        return lower_bound
    for edits, wavefront in enumerate(
        islice(_iter_wavefronts(words, source), max_edits + 1)
    ):
        if wavefront.get(len(source) - len(words)) == len(words):
            return edits
    return inf


def _may_pay_off(
    words: Sequence, source: Sequence, pos: int, min_similarity: float
) -> bool:
    """Return whether a shared n-gram could offset the edits from the first mismatch at ``pos``."""
    ngram_size = ceil(min_similarity / max(1 - min_similarity, 0.125) - 1e-9)

    def iter_ngrams(text: Sequence) -> Iterator[tuple]:
        return zip(
            *(
                text[pos + k : pos + (PATIENCE + 1) * ngram_size]
                for k in range(ngram_size)
            )
        )

    return ngram_size < 1 or not set(iter_ngrams(words)).isdisjoint(iter_ngrams(source))


def _find_best_extension(
    words: Sequence, source: Sequence, min_similarity: float
) -> tuple[int, int, int]:
    """Return (length, source length, edits) for the best sufficiently similar prefix alignment."""
    prefix_length = next(_iter_wavefronts(words, source))[0]
    if not _may_pay_off(words, source, prefix_length, min_similarity):
        return prefix_length, prefix_length, 0
    best, best_score = (0, 0, 0), 0.0
    for edits, wavefront in enumerate(_iter_wavefronts(words, source)):
        n_aligned, _, pos, diagonal = max(
            (min(pos, pos + d), -abs(d), pos, d) for d, pos in wavefront.items()
        )
        score = n_aligned * (1 - min_similarity) - edits
        if not edits or score > best_score:
            best = (pos, pos + diagonal, edits)
            best_score = score
        if (
            edits >= best[2] + PATIENCE
            or pos == len(words)
            or pos + diagonal == len(source)
        ):
            return best


def _find_candidate_extensions(
    words: Sequence, source: Sequence, max_edits: int
) -> list[tuple[int, int, int]]:
    """List (length, source length, edits) for prefix alignments whose last edit gains a match."""
    return [
        (pos, pos + diagonal, edits)
        for edits, (prev_wavefront, wavefront) in enumerate(
            pairwise([{}, *islice(_iter_wavefronts(words, source), max_edits + 1)])
        )
        for diagonal, pos in wavefront.items()
        if pos > prev_wavefront.get(diagonal, -1)
        if not edits
        or (min(pos, pos + diagonal) and words[pos - 1] == source[pos + diagonal - 1])
    ]


def min_shared_bigrams(min_words: int, min_similarity: float) -> int:
    """Return the minimum number of word bigrams that a passage must share with its source."""
    return int(min_words * (2 - 1 / min_similarity)) - 1 if min_similarity else 0


def align(
    chain: list[Anchor],
    words: list,
    source: list,
    min_words: int,
    min_similarity: float,
    max_gap_edits: int,
) -> Iterator[Alignment]:
    """Yield alignments along a chain that reach ``min_words`` matches and ``min_similarity``.

    Anchors are verified against the words, gaps are aligned, and both ends are extended. A chain
    that fails the thresholds, or has a gap over ``max_gap_edits``, is split at its costliest gap.
    """
    thresholds = min_words, min_similarity, max_gap_edits
    chain = [
        a
        for a in chain
        if words[a.start : a.end] == source[a.source_start : a.source_end]
    ]
    min_bigrams = min_shared_bigrams(min_words, min_similarity)
    if (
        sum(anchor.length - 1 for anchor in chain) < min_bigrams
        and sum(map(set(pairwise(source)).__contains__, pairwise(words))) < min_bigrams
    ):
        return
    gap_edits = [
        edit_distance(
            words[a.end : b.start], source[a.source_end : b.source_start], max_gap_edits
        )
        for a, b in pairwise(chain)
    ]
    pending = [(0, len(chain) - 1)] if chain else []
    while pending:
        low, high = pending.pop()
        first = chain[low]
        last = chain[high]
        inner_edits = gap_edits[low:high]
        core = Alignment(
            first.start, last.end, first.source_start, last.source_end, sum(inner_edits)
        )
        if core.edits < inf and (
            extended := _extend_alignment(core, words, source, *thresholds)
        ):
            yield extended
        elif inner_edits:
            worst_gap = low + inner_edits.index(max(inner_edits))
            pending += [(low, worst_gap), (worst_gap + 1, high)]


def _extend_alignment(
    core: Alignment,
    words: list,
    source: list,
    min_words: int,
    min_similarity: float,
    max_edits: int,
) -> Alignment | None:
    """Extend a core alignment into a passage that meets the thresholds, or return None.

    Extensions that meet ``min_similarity`` on their own are tried first. If that fails, less
    similar ones are tried, since the core's matches may compensate for their edits.
    """

    def meets_thresholds(alignment: Alignment) -> bool:
        return alignment.matches >= min_words and alignment.similarity >= min_similarity

    def get_left_context(text: list, start: int) -> list:
        return text[max(start - MAX_EXTENSION, 0) : start][::-1]

    def get_right_context(text: list, end: int) -> list:
        return text[end : end + MAX_EXTENSION]

    contexts = (
        (
            get_left_context(words, core.start),
            get_left_context(source, core.source_start),
        ),
        (
            get_right_context(words, core.end),
            get_right_context(source, core.source_end),
        ),
    )
    extended = _apply_extensions(
        core, *(_find_best_extension(*context, min_similarity) for context in contexts)
    )
    if meets_thresholds(extended):
        return extended
    extension_pairs = product(
        *(_find_candidate_extensions(*context, max_edits) for context in contexts)
    )
    passages = filter(
        meets_thresholds, (_apply_extensions(core, *pair) for pair in extension_pairs)
    )
    return max(
        passages,
        key=lambda passage: (passage.similarity, passage.matches),
        default=None,
    )


def _apply_extensions(
    core: Alignment, left: Sequence[int], right: Sequence[int]
) -> Alignment:
    return Alignment(
        core.start - left[0],
        core.end + right[0],
        core.source_start - left[1],
        core.source_end + right[1],
        core.edits + left[2] + right[2],
    )
