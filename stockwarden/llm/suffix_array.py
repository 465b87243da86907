"""Suffix array construction and binary search for a single corpus shard."""

from __future__ import annotations

import numpy as np

from stockwarden.llm.arrays import is_run_start, sort_with_indices

# Sentinels sort below all text symbols. TERMINAL ends the shard and SEPARATOR ends each text.
TERMINAL, SEPARATOR, FIRST_SYMBOL = 0, 1, 2


def concat_with_separators(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build a shard from a ragged array of zero-based symbols. Return it with its text offsets."""
    separated = np.insert(
        symbols.astype(np.int32) + FIRST_SYMBOL, offsets[1:], SEPARATOR
    )
    return np.append(separated, np.int32(TERMINAL)), offsets + np.arange(len(offsets))


def suffix_array(shard: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling (Larsson and Sadakane, 2007).

    Each round sorts only the suffixes that are still tied.
    """
    size = len(shard)
    rank_bits = len(shard).bit_length()
    dense_symbols = (np.cumsum(np.bincount(shard) > 0) - 1)[shard]
    symbol_bits = max(int(dense_symbols.max()).bit_length(), 1)
    prefix_length = min(max((63 - rank_bits) // symbol_bits, 1), size)
    keys = dense_symbols.copy()
    for step in range(1, prefix_length):
        keys <<= symbol_bits
        keys[:-step] |= dense_symbols[step:]

    rank = np.empty(size, np.int32)
    tied = np.arange(size)
    rows = np.arange(size, dtype=np.int32)
    while len(tied):
        keys, order = sort_with_indices(keys)
        tied, is_start = tied[order], is_run_start(keys)
        group_ranks = np.maximum.accumulate(rows * is_start)
        rank[tied] = group_ranks
        still_tied = np.flatnonzero(~(is_start & np.roll(is_start, -1)))
        tied, rows = tied[still_tied], rows[still_tied]
        keys = (
            group_ranks[still_tied].astype(np.int64) << rank_bits
            | rank[tied + prefix_length]
        )
        prefix_length *= 2
    suffixes = np.empty(size, np.int64)
    suffixes[rank] = np.arange(size)
    return suffixes


def common_prefix_lengths(
    left: np.ndarray,
    left_starts: np.ndarray,
    right: np.ndarray,
    right_starts: np.ndarray,
    max_length: np.ndarray | int,
) -> np.ndarray:
    """Return each position pair's common prefix length, up to ``max_length`` or the text's end."""
    lengths = np.zeros(len(left_starts), np.int64)
    max_length = np.broadcast_to(max_length, len(left_starts))
    active, step = np.flatnonzero(max_length), 0
    while len(active):
        symbols = left[left_starts[active] + step]
        active = active[
            (symbols == right[right_starts[active] + step]) & (symbols >= FIRST_SYMBOL)
        ]
        step += 1
        lengths[active] = step
        active = active[max_length[active] > step]
    return lengths


def find_insertion_points(
    shard: np.ndarray,
    suffixes: np.ndarray,
    patterns: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    after: bool = False,
) -> np.ndarray:
    """Find each pattern's lower bound (upper bound if ``after``) by vectorized binary search."""
    low = np.zeros(len(starts), np.int64)
    high = np.full(len(starts), len(suffixes))
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) // 2
        suffix_starts = suffixes[middle]
        pattern_starts = starts[active]
        length = lengths[active]
        lcp = common_prefix_lengths(
            shard, suffix_starts, patterns, pattern_starts, length
        )
        is_smaller = shard[suffix_starts + lcp] < patterns[pattern_starts + lcp]
        go_right = np.where(lcp == length, after, is_smaller)
        low[active[go_right]] = middle[go_right] + 1
        high[active[~go_right]] = middle[~go_right]
    return low
