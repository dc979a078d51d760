"""Build and merge Burrows-Wheeler transforms (BWT) of string collections to find repeats.

Each shard sorts its own suffixes once. No global sort is needed: an *interleave* records which
shard each merged row comes from, and every pass over the transforms refines it by one more
symbol (Holt and McMillan, Bioinformatics 2014). Rows that are still tied form blocks whose common
prefix is as long as the number of passes (Egidi and Manzini, SPIRE 2017).
"""

from dataclasses import dataclass

import numpy as np

from pacegate.llm.batches import changes


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The last symbol must be unique."""
    ranks = symbols.astype(np.int64)
    prefix_length = 1
    size = len(symbols)
    while True:
        bits = max(int(ranks.max()).bit_length(), 1)
        keys = np.zeros(size, np.int64)
        for i in range(63 // bits):
            shifted_ranks = ranks[i * prefix_length :]
            keys <<= bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        order = np.argsort(keys)
        is_new_key = changes(keys[order])
        if is_new_key.all():
            return order
        ranks[order] = np.cumsum(is_new_key) - 1
        prefix_length *= 63 // bits


@dataclass(frozen=True)
class Transform:
    """The BWT of a string collection: the byte preceding each suffix, in sorted suffix order.

    Each string ends in a unique sentinel that sorts before all bytes, so row i is the empty suffix
    of string i. ``heads`` are the rows of whole strings, which have no preceding byte.
    """

    preceding: np.ndarray
    heads: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> "Transform":
        """Build the BWT of the strings in ``data`` delimited by ``offsets``."""
        n_strings = len(offsets) - 1
        symbols = np.insert(
            data.astype(np.int32) + n_strings, offsets[1:], np.arange(n_strings)
        )
        preceding = symbols[build_suffix_array(symbols) - 1] - n_strings
        return cls(preceding.clip(0).astype(np.uint8), np.flatnonzero(preceding < 0))

    def steps_back(self) -> np.ndarray:
        """Return the LF mapping from each non-head row to the suffix starting one byte earlier."""
        symbols = self.preceding.astype(np.int16)
        symbols[self.heads] = -1
        lf_mapping = np.empty(len(symbols), np.int64)
        lf_mapping[np.argsort(symbols, kind="stable")] = np.arange(len(symbols))
        return lf_mapping


def _locate_window_ends(lf_mapping: np.ndarray, n_windows: np.ndarray) -> np.ndarray:
    """Return, for each row, the id of the window that ends where its suffix starts, or -1."""
    window_by_row = np.full(len(lf_mapping), -1)
    rows = np.arange(len(n_windows))
    window_ids = np.cumsum(n_windows) - 1
    remaining = n_windows
    while (is_active := remaining > 0).any():
        rows = rows[is_active]
        window_ids = window_ids[is_active]
        remaining = remaining[is_active]
        window_by_row[rows] = window_ids
        rows = lf_mapping[rows]
        window_ids = window_ids - 1
        remaining = remaining - 1
    return window_by_row


def find_repeated_intervals(
    shards: list[Transform], n_windows: list[np.ndarray], window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Partially merge BWTs to find the windows of ``window_size`` bytes that occur more than once.

    ``n_windows`` gives the window count of each string in each shard; window ids are assigned
    consecutively in that order. Returns the repeated window ids in merged order and the interval
    id of each. An interval is a run of rows whose common prefix is the whole window.

    Each pass skips rows that cannot affect the result: those too close to the start of a string
    to form a full window, and those in singleton blocks, whose position is final.
    """
    lf_mappings = [shard.steps_back() for shard in shards]
    row_offsets = np.cumsum([0, *map(len, lf_mappings)])
    window_offsets = np.cumsum([0, *(counts.sum() for counts in n_windows)])
    shard_window_ids = [
        _locate_window_ends(lf, counts) for lf, counts in zip(lf_mappings, n_windows)
    ]
    preceding = np.concatenate([shard.preceding for shard in shards])
    global_lf = np.concatenate(
        [lf + offset for lf, offset in zip(lf_mappings, row_offsets)]
    )

    # Initialize the interleave with the shards concatenated in a single block.
    interleave = np.flatnonzero(np.concatenate(shard_window_ids) >= 0)
    window_ids = np.concatenate(
        [
            ids[ids >= 0] + offset
            for ids, offset in zip(shard_window_ids, window_offsets)
        ]
    )
    block_ids = np.zeros(len(interleave), np.int64)
    for _ in range(window_size):
        symbols = preceding[interleave]
        order = np.argsort(symbols, kind="stable")
        is_block_start = changes(symbols[order]) | changes(block_ids[order])
        is_repeated = ~(is_block_start & np.append(is_block_start[1:], True))
        order = order[is_repeated]
        block_ids = np.cumsum(is_block_start)[is_repeated]
        interleave = global_lf[interleave[order]]
        window_ids = window_ids[order]
    return window_ids, block_ids
