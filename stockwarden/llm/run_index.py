"""Run-length compressed index (r-index) of one text shard (Gagie, Navarro and Prezza, 2018).

Stores the runs of the Burrows-Wheeler transform (BWT) and samples the suffix array only at run
boundaries and at sparse, evenly spaced entry points. More repetitive text produces fewer runs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from stockwarden.llm.arrays import lengths_to_offsets, is_run_start, find_item_indices
from stockwarden.llm.suffix_array import (
    FIRST_SYMBOL,
    common_prefix_lengths,
    suffix_array,
)

# Symbols per lane. The text is split into lanes that are scanned in lockstep.
_LANE = 128


class RunIndex(NamedTuple):
    """BWT runs in row order, with suffix array samples."""

    symbols: np.ndarray  # symbol of each run
    heads: np.ndarray  # first row of each run
    images: np.ndarray  # LF mapping (backward step) of each run's first row
    head_samples: np.ndarray  # suffix array value at each run's first row
    tail_samples: np.ndarray  # suffix array value at each run's last row
    entry_rows: np.ndarray  # row of the suffix where each lane starts
    entry_samples: np.ndarray  # suffix array value at the row preceding each entry row


def build_index(shard: np.ndarray) -> RunIndex:
    """Build the index for a shard. This is the only step that needs the full suffix array."""
    suffixes = suffix_array(shard)
    bwt = shard[suffixes - 1]
    heads = np.flatnonzero(is_run_start(bwt))
    symbols = bwt[heads].astype(np.uint16)
    lengths = np.diff(heads, append=len(shard))
    symbol_order = np.argsort(symbols, kind="stable")
    lf_heads = np.empty_like(heads)
    lf_heads[symbol_order] = lengths_to_offsets(lengths[symbol_order])[:-1]
    entry_rows = np.flatnonzero((len(shard) - 1 - suffixes) % _LANE == 0)
    entry_rows = entry_rows[np.argsort(-suffixes[entry_rows])]
    samples = suffixes[heads], suffixes[heads + lengths - 1]
    return RunIndex(
        symbols, heads, lf_heads, *samples, entry_rows, suffixes[entry_rows - 1]
    )


def matching_statistics(
    index: RunIndex, shard: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and length of each suffix's longest match among smaller suffixes.

    Scans the text backwards through the index. Within a run, the previous row has the same
    preceding symbol, so the match extends by one. At a run head the match breaks, and the next best
    starts just before the tail sample of that symbol's previous run. Lengths are capped at
    ``max_length``.
    """
    size = len(shard)
    symbol_order = np.argsort(index.symbols, kind="stable")
    restarts = np.empty_like(index.heads)
    restarts[symbol_order] = (np.roll(index.tail_samples[symbol_order], 1) - 1) % size
    restart_lengths = common_prefix_lengths(
        shard, (index.head_samples - 1) % size, shard, restarts, max_length
    )

    pointers = np.empty(size, np.int32)
    lengths = np.empty(size, np.int32)
    position = np.arange(size - 1, -1, -_LANE)
    row = index.entry_rows
    pointer = index.entry_samples
    length = common_prefix_lengths(shard, position, shard, pointer, max_length)
    for _ in range(min(_LANE, size)):
        pointers[position], lengths[position] = pointer, length
        run = find_item_indices(index.heads, row)
        run_offset = row - index.heads[run]
        extended_length = np.minimum(length + 1, max_length) * (
            index.symbols[run] >= FIRST_SYMBOL
        )
        pointer = np.where(run_offset, pointer - 1, restarts[run])
        length = np.where(run_offset, extended_length, restart_lengths[run])
        position = position - 1
        row = index.images[run] + run_offset
    return pointers, lengths


def repeated_windows(shard: np.ndarray, window: int) -> np.ndarray:
    """Return the start positions of substrings of length ``window`` that also occur earlier.

    Full-length matches link all occurrences of a substring into a chain. Every position in a chain
    except the earliest is a duplicate.
    """
    pointers, lengths = matching_statistics(build_index(shard), shard, window)
    positions = np.arange(len(shard), dtype=np.int32)
    roots = np.where(lengths == window, pointers, positions)
    while not np.array_equal(next_roots := roots[roots], roots):
        roots = next_roots
    first_positions = positions.copy()
    np.minimum.at(first_positions, roots, positions)
    return np.flatnonzero(first_positions[roots] < positions)
