"""Exact top-k search by inner product, with the threshold algorithm (Fagin, Lotem and Naor, 2001).

Vectors are partitioned into shards and queries into blocks. Each task processes one block-shard
pair and sorts the shard along every dimension. A query scans each sorted list from its
highest-scoring end and computes the full score of every vector it encounters. The values at the
current depth give an upper bound on the scores of all unseen vectors, so the scan stops once that
bound cannot beat the query's kth result.

Queries scan in lockstep and share candidate vectors, so scoring is a single matrix multiplication.
Each query still has its own bound and terminates independently.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwarden.llm.arrays import lengths_to_offsets
from stockwarden.llm.tallies import choose_group_count
from stockwarden.sources.scratch import materialize

_RESULT_SCHEMA = pa.schema(
    (name, pa.int64()) for name in ("query_id", "variant", "vec_id", "score")
)
# Sentinel for an unfilled top-k slot; lower than any real score.
EMPTY_SCORE = np.iinfo(np.int64).min + 1
# Sentinel for any score at or below this value. It is only an error if it reaches the top k.
_UNDERFLOW_SCORE = EMPTY_SCORE + 1
_OVERFLOW_MESSAGE = (
    "a score among the best does not fit into 64 bits; use a smaller scale"
)
_QUERY_BATCH_SIZE = 256
_VECTOR_BATCH_SIZE = 2048


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    scale: int = 1024,
    shard_values: int = 1 << 21,
    block_queries: int = 1 << 13,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's top ``k`` vectors, or all if fewer.

    Both inputs have ``vec_id, embedding``. Each component ``x`` is quantised to
    ``floor(scale * x)``, so scores are exact integers. Ties go to the smaller id, and rows with the
    query's id are excluded. Shorter vectors are zero-padded. Rows are dropped if their id or vector
    is null, or if a component is null or non-finite. Vectors of any norm are supported, but an
    error is raised if a top-k score does not fit in int64, whose three lowest values are reserved.
    Duplicate vectors are returned as separate results. Identical queries are deduplicated, and
    distinct queries that share an id are ranked separately. Other columns are ignored.

    Each task holds about ``shard_values`` components and ``block_queries`` queries.
    """
    if k < 1:
        raise ValueError("k must be positive")
    query_df = materialize(_quantise(queries, scale).distinct())
    vector_df = materialize(_quantise(vectors, scale))
    num_vectors, num_dims = vector_df.agg(F.count("*"), F.max(F.size("vector"))).first()
    num_shards = choose_group_count(
        vector_df, num_vectors * (num_dims or 1), shard_values
    )
    num_blocks = max(math.ceil(query_df.count() / block_queries), 1)

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))

    # Hashing the file position also distributes duplicate rows and is stable across task retries.
    position_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    vector_df = vector_df.select(
        "*", F.pmod(position_hash, F.lit(num_shards)).alias("shard")
    )
    query_df = query_df.withColumn("variant", F.xxhash64("vec_id", "vector"))
    query_df = query_df.withColumn("block", F.pmod("variant", F.lit(num_blocks)))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return (
            _search_tile(block, shard, k)
            if len(block) and len(shard)
            else _RESULT_SCHEMA.empty_table()
        )

    candidates = (
        query_df.withColumn("shard", explode_range(num_shards))
        .groupBy("block", "shard")
        .cogroup(
            vector_df.withColumn("block", explode_range(num_blocks)).groupBy(
                "block", "shard"
            )
        )
        .applyInArrow(
            search, ", ".join(f"{name} long" for name in _RESULT_SCHEMA.names)
        )
    )
    rank_window = Window.partitionBy("query_id", "variant").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked = candidates.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    score = F.when(F.col("score") > _UNDERFLOW_SCORE, F.col("score")).otherwise(
        F.raise_error(_OVERFLOW_MESSAGE)
    )
    return ranked.filter(F.col("rank") <= k).withColumn("score", score)


class SortedLists:
    """Index of one shard's integer-valued vectors, sorted along each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors.T, axis=1).astype(np.int32)
        self.norms = _norms(vectors)

    def top(
        self, queries: np.ndarray, k: int, excluded_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top-k ids, their scores, and the number of vectors scored."""
        size = len(self.ids)
        dimensions = np.arange(len(self.order))
        ids = np.zeros((len(queries), k), np.int64)
        scores = np.full((len(queries), k), EMPTY_SCORE)
        active = np.arange(len(queries))
        scored_counts = np.zeros(len(queries), np.int64)
        unseen, depth = np.ones(size, bool), 0
        while len(active) and unseen.any():
            weights = queries[active]
            depths = slice(depth, depth := min(2 * depth + k, size))
            candidates = np.flatnonzero(self._met(weights, depths) & unseen)
            unseen[candidates] = False
            scored_counts[active] += len(candidates)
            for start in range(0, len(candidates), _VECTOR_BATCH_SIZE):
                rows = candidates[start : start + _VECTOR_BATCH_SIZE]
                batch_scores = self._scores(weights, rows, excluded_ids[active])
                merged = _merge_top_k(
                    ids[active], scores[active], self.ids[rows], batch_scores
                )
                ids[active], scores[active] = merged
            low, high = self.vectors[self.order[:, [depth - 1, -depth]].T, dimensions]
            terms = weights.astype(np.float64) * np.where(weights > 0, high, low)
            # The bound combines many vectors and may overflow int64, so use a double and round up.
            bounds = (
                terms.sum(axis=1)
                + np.abs(terms).sum(axis=1) * len(dimensions) * 2.0**-50
            )
            bounds = np.where(
                np.isnan(bounds), np.inf, np.maximum(bounds, _UNDERFLOW_SCORE)
            )
            # A vector that equals the kth score could still win the tiebreak on id.
            active = active[bounds >= scores[active, -1]]
        return ids, scores, scored_counts

    def _scores(
        self, queries: np.ndarray, rows: np.ndarray, excluded_ids: np.ndarray
    ) -> np.ndarray:
        """Compute exact scores for ``rows``. A pair's norm product bounds all its partial sums."""
        vectors = self.vectors[rows]
        norms = self.norms[rows]
        query_norms = _norms(queries)
        excluded = excluded_ids[:, None] == self.ids[rows]
        score_bound = query_norms.max() * norms.max()
        # Doubles multiply much faster and are exact as long as every partial sum fits in 53 bits.
        dtype = np.float64 if score_bound < 2.0**52 else np.int64
        scores = (queries.astype(dtype) @ vectors.astype(dtype).T).astype(np.int64)
        scores[excluded] = EMPTY_SCORE
        if score_bound >= 2.0**62:
            for query_idx, vector_idx in np.argwhere(
                (np.outer(query_norms, norms) >= 2.0**62) & ~excluded
            ):
                scores[query_idx, vector_idx] = _checked_score(
                    queries[query_idx], vectors[vector_idx]
                )
        return scores

    def _met(self, weights: np.ndarray, depths: slice) -> np.ndarray:
        """Return a mask of the vectors found at the given depths in any query's scan direction."""
        descending = (weights > 0).any(axis=0)
        ascending = (weights < 0).any(axis=0)
        # An all-zero query has no preferred scan direction, so pick one arbitrarily.
        ascending[0] |= not weights.any(axis=1).all()
        visited = np.zeros(len(self.ids), bool)
        visited[self.order[:, ::-1][descending, depths]] = visited[
            self.order[ascending, depths]
        ] = True
        return visited


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.maximum(np.linalg.norm(vectors, axis=1), 1)


def _checked_score(query: np.ndarray, vector: np.ndarray) -> int:
    """Compute one score with arbitrary-precision integers.

    Positive overflow raises immediately, since that score would be at the top of the ranking.
    """
    score = sum(
        int(x) * int(y) for x, y in zip(query.tolist(), vector.tolist()) if x and y
    )
    if score >= 1 << 63:
        raise OverflowError(_OVERFLOW_MESSAGE)
    return max(score, _UNDERFLOW_SCORE)


def _merge_top_k(
    ids: np.ndarray, scores: np.ndarray, new_ids: np.ndarray, new_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge a shared batch of candidate vectors into each query's top-k results."""
    (num_queries, k), thresholds = scores.shape, scores[:, -1:]
    if len(new_ids) > k and (thresholds == EMPTY_SCORE).any():
        thresholds = np.maximum(
            thresholds, np.partition(new_scores, -k, axis=1)[:, [-k]]
        )
    query_idx, vector_idx = np.divmod(
        np.flatnonzero(new_scores >= thresholds), len(new_ids)
    )
    new_ids = new_ids[vector_idx]
    new_scores = new_scores[query_idx, vector_idx]
    qualifies = (new_scores > scores[query_idx, -1]) | (new_ids < ids[query_idx, -1])
    query_idx = np.append(np.arange(num_queries).repeat(k), query_idx[qualifies])
    ids = np.append(ids, new_ids[qualifies])
    scores = np.append(scores, new_scores[qualifies])
    order = np.lexsort([ids, -scores, query_idx])
    top_idx = order[
        lengths_to_offsets(np.bincount(query_idx))[:-1, None] + np.arange(k)
    ]
    return ids[top_idx], scores[top_idx]


def _quantise(df: DataFrame, scale: int) -> DataFrame:
    def safe_floor(x: Column) -> Column:
        # Larger doubles are already integers and may overflow the long that ``floor`` returns.
        return F.when(F.abs(x) < 2.0**52, F.floor(x).cast("double")).otherwise(x)

    embedding = F.col("embedding").cast("array<double>")
    # Null, infinite and NaN components all make this comparison fail.
    all_finite = F.forall(embedding, lambda x: F.abs(x) < math.inf)
    vector = F.transform(embedding, lambda x: safe_floor(x * scale)).alias("vector")
    rows_with_id = df.filter(F.col("vec_id").isNotNull())
    return rows_with_id.filter(all_finite).select(F.col("vec_id").cast("long"), vector)


def _search_tile(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    lengths = [
        pc.list_value_length(table["vector"]).to_numpy() for table in (block, shard)
    ]
    num_dims = max(1, *(int(row_lengths.max()) for row_lengths in lengths))
    queries, vectors = (
        np.zeros((len(row_lengths), num_dims)) for row_lengths in lengths
    )
    for matrix, table, row_lengths in zip((queries, vectors), (block, shard), lengths):
        matrix[np.arange(num_dims) < row_lengths[:, None]] = pc.list_flatten(
            table["vector"]
        ).to_numpy()

    query_ids, k = block["vec_id"].to_numpy(), min(k, len(shard))
    batches = np.array_split(
        np.arange(len(block)), math.ceil(len(block) / _QUERY_BATCH_SIZE)
    )
    # Norms and bounds may overflow, which only means that more pairs are checked.
    with np.errstate(over="ignore", invalid="ignore"):
        index = SortedLists(shard["vec_id"].to_numpy(), vectors)
        rankings = [index.top(queries[batch], k, query_ids[batch]) for batch in batches]
    ids, scores, _ = map(np.concatenate, zip(*rankings))
    filled_slots = np.nonzero(scores != EMPTY_SCORE)
    query_keys = block.select(["vec_id", "variant"]).take(filled_slots[0])
    return pa.table(
        [*query_keys.columns, ids[filled_slots], scores[filled_slots]],
        schema=_RESULT_SCHEMA,
    )
