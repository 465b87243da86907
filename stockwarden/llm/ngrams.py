"""Count hashed byte n-grams for use as text classifier features."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Knuth's multiplier for hashing 32-bit values.
_MULTIPLIER = np.uint32(2654435761)


def ngram_counts(
    data: np.ndarray, offsets: np.ndarray, orders: Sequence[int], hash_bits: int
) -> np.ndarray:
    """Return a matrix with one row of ``2 ** hash_bits`` counts per text in a ragged byte array."""
    n_texts = len(offsets) - 1
    n_cells = n_texts << hash_bits
    lengths = np.diff(offsets)
    row_starts = np.repeat(np.arange(n_texts, dtype=np.uint32) << hash_bits, lengths)
    padded = np.concatenate([data, np.zeros(max(orders), np.uint8)]).astype(np.uint32)
    hashes = np.ones(len(data), np.uint32)
    cell_indices = []
    for order in range(1, max(orders) + 1):
        hashes = (
            (hashes ^ (hashes >> 15)) + padded[order - 1 :][: len(data)]
        ) * _MULTIPLIER
        if order in orders:
            cell_indices.append(
                np.minimum(row_starts | hashes >> (32 - hash_bits), n_cells)
            )
        # Longer n-grams starting here would cross a text boundary, so send them to a discard cell.
        row_starts[offsets[1:][lengths >= order] - order] = n_cells
    counts = np.bincount(np.concatenate(cell_indices), minlength=n_cells + 1)
    return counts[:n_cells].astype(np.float32).reshape(n_texts, -1)
