"""Exact Jaccard similarity links within dense groups, where nearly all set pairs are candidates.

Filtering cannot prune a dense group, so its sets are partitioned into blocks, and the intersection
sizes for each pair of blocks (a tile) are computed by matrix multiplication. The number of
comparisons is still quadratic in the group size, but memory per tile is bounded, tiles are
distributed across all tasks, and links can be counted without materializing them as rows.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

_BLOCK_SETS = 1024
_BLOCK_TOKENS = 1 << 19
_TOKENS_PER_PRODUCT = 1024


def block_count(sets: Column, tokens: Column) -> Column:
    """Return the number of blocks for a group, given its set count and total token count."""
    return F.least(sets, F.ceil(F.greatest(sets / _BLOCK_SETS, tokens / _BLOCK_TOKENS)))


def count_links(sets: DataFrame, share: Fraction) -> DataFrame:
    """Count the copies of other sets linked to each set, as one ``node, others`` row per tile.

    ``sets`` has ``node, doc_id, size, tokens, copies``, plus the group's ``root, blocks``.
    ``share`` is the Jaccard similarity threshold.
    """

    def count_tile_links(tile: pa.Table) -> pa.Table:
        left, right, _ = _find_similar_pairs(tile, share)
        copies = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        return pa.table({"node": tile["node"], "others": link_counts})

    return _group_by_tile(sets).applyInArrow(count_tile_links, "node long, others long")


def links(sets: DataFrame, share: Fraction) -> DataFrame:
    """Return one ``left_id, right_id, similarity`` row per link counted by ``count_links``."""

    def list_tile_links(tile: pa.Table) -> pa.Table:
        left, right, similarity = _find_similar_pairs(tile, share)
        pair_ids = {
            "left_id": tile["doc_id"].take(left),
            "right_id": tile["doc_id"].take(right),
        }
        return pa.table({**pair_ids, "similarity": similarity})

    return _group_by_tile(sets).applyInArrow(
        list_tile_links, "left_id long, right_id long, similarity double"
    )


def _group_by_tile(sets: DataFrame) -> GroupedData:
    replicated = sets.select(
        *("root", "node", "doc_id", "size", "tokens", "copies"),
        F.pmod(F.xxhash64("node"), "blocks").alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("partner"),
    )
    tile_keys = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    return replicated.withColumns(tile_keys).groupBy("root", "low", "high")


def _find_similar_pairs(
    tile: pa.Table, share: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and similarity of each pair in the tile that meets the threshold."""
    block, size, low, high = (
        tile[name].to_numpy() for name in ("block", "size", "low", "high")
    )
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    overlaps = _count_overlaps(tile["tokens"].combine_chunks(), left, right)
    union_sizes = size[left, None] + size[right] - overlaps
    is_similar = overlaps * share.denominator >= union_sizes * share.numerator
    pairs = np.nonzero(np.triu(is_similar, 1) if low[0] == high[0] else is_similar)
    return left[pairs[0]], right[pairs[1]], overlaps[pairs] / union_sizes[pairs]


def _count_overlaps(
    sets: pa.ListArray, ours: np.ndarray, theirs: np.ndarray
) -> np.ndarray:
    """Return pairwise intersection sizes between the sets indexed by ``ours`` and ``theirs``.

    Counts are only valid for pairs of different rows.
    """
    tokens = sets.flatten().to_numpy()
    row_indices = np.repeat(np.arange(len(sets)), pc.list_value_length(sets).to_numpy())
    _, token_counts = np.unique(tokens, return_counts=True)
    is_shared = token_counts > 1
    row_indices = row_indices[np.argsort(tokens)][np.repeat(is_shared, token_counts)]
    col_indices = np.repeat(np.arange(is_shared.sum()), token_counts[is_shared])

    overlaps = np.zeros((len(ours), len(theirs)), np.int64)
    for start in range(0, is_shared.sum(), _TOKENS_PER_PRODUCT):
        batch = slice(*col_indices.searchsorted([start, start + _TOKENS_PER_PRODUCT]))
        incidence = np.zeros(
            (len(sets), col_indices[batch][-1] - start + 1), np.float32
        )
        incidence[row_indices[batch], col_indices[batch] - start] = 1
        overlaps += (incidence[ours] @ incidence[theirs].T).astype(np.int64)
    return overlaps
