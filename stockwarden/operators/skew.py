"""Hot key detection and skew-aware joins.

A single store, scanner or burst of duplicates can account for a third of a feed. Hot keys are
detected by sampling the key columns, and only those keys are split, so the rest keep the cheapest
plan. Sampling affects only partitioning; results are always exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwarden.functions.logic import null_as_false, all_not_null
from stockwarden.sources.scratch import materialize
from stockwarden.sources.sizes import (
    fits_broadcast,
    get_row_count_bound,
    is_size_estimated,
    estimate_partition_count,
)

# Keys with up to this many rows are never split.
MIN_GROUP_ROWS_CONF = "spark.stockwarden.skew.minGroupRows"

_DEFAULT_MIN_GROUP_ROWS = 100_000
_SAMPLED_ROWS_PER_HOT_KEY = 100
# A task can hold this multiple of the minimum group size, even with a copy per sort and window.
_SKEW_TOLERANCE_FACTOR = 10


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _hash_keys(keys: Sequence[str]) -> Column:
    return F.xxhash64(*(F.col(key).cast("string") for key in keys))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of keys skewed enough to split, up to the number of shuffle tasks.

    A key is hot if it would cause a straggler task, or if its row count exceeds both the average
    partition size and what a single task can sort efficiently.
    """
    return find_hot_keys_per_key_set(df, keys)[0]


def find_hot_keys_per_key_set(
    df: DataFrame, *key_sets: Sequence[str]
) -> list[list[int]]:
    """Return the ``find_hot_keys`` result for each set of key columns, using a single sample."""
    spark = df.sparkSession
    min_rows = max(
        int(spark.conf.get(MIN_GROUP_ROWS_CONF, str(_DEFAULT_MIN_GROUP_ROWS))), 1
    )
    if (
        row_count_bound := get_row_count_bound(df)
    ) is not None and row_count_bound <= min_rows:
        return [[] for _ in key_sets]

    num_partitions = max(get_shuffle_partitions(df), estimate_partition_count(df))
    num_cores = spark.sparkContext.defaultParallelism
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    sample_df = df.select(*dict.fromkeys(chain(*key_sets))).sample(fraction, seed=0)
    hashes_df = sample_df.select(F.posexplode(F.array(*map(_hash_keys, key_sets))))
    counts_df = hashes_df.groupingSets([["pos", "col"], []], "pos", "col").count()
    top_counts = counts_df.orderBy(F.desc("count"), "pos").take(
        len(key_sets) * num_partitions + 1
    )
    estimates = {
        (set_index, key_hash): count / fraction
        for set_index, key_hash, count in top_counts
    }
    total_rows = estimates.pop((None, None), 0) / len(key_sets)
    straggler_threshold = max(2 * total_rows / num_cores, min_rows)
    size_threshold = max(total_rows / num_partitions, _SKEW_TOLERANCE_FACTOR * min_rows)
    hot = [
        key
        for key, count in estimates.items()
        if count > min(straggler_threshold, size_threshold)
    ]
    return [
        [key_hash for set_index, key_hash in hot if set_index == i][:num_partitions]
        for i in range(len(key_sets))
    ]


def is_hot_key(keys: Sequence[str], hot: Sequence[int]) -> Column:
    """Return whether a row's key is among those detected by ``find_hot_keys``; never null."""
    return _hash_keys(keys).isin(list(hot))


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    only: Column | None = None,
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Left join a lookup table, typically with one row per key, salting hot keys if needed.

    Spark broadcasts the lookup table if it is within the session's broadcast threshold. Otherwise
    ``df`` is shuffled in a single pass: rows with hot keys are salted by source partition ID, and
    the matching lookup rows are replicated to every partition.

    ``only`` is a predicate selecting the rows that need the lookup columns. Other rows, and rows
    with null keys, are salted the same way and may get nulls. Pass ``hot`` to reuse precomputed
    hot key hashes.
    """
    lookup_cols = [name for name in lookup_df.columns if name not in keys]
    if not fits_broadcast(lookup_df) and is_size_estimated(lookup_df):
        # Size estimates are often far too high; materializing is cheaper than shuffling the input.
        lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(lookup_df, list(keys), "left").select(*df.columns, *lookup_cols)

    hot = find_hot_keys(df, keys) if hot is None else hot
    num_partitions = get_shuffle_partitions(df)
    hash_partition = F.pmod(_hash_keys(keys), F.lit(num_partitions)).cast("int")
    skip_salting = (
        all_not_null(*keys)
        & ~is_hot_key(keys, hot)
        & (True if only is None else null_as_false(only))
    )
    salt = F.when(skip_salting, hash_partition).otherwise(
        F.spark_partition_id() % num_partitions
    )
    hot_key_salts = F.when(
        is_hot_key(keys, hot), F.sequence(F.lit(0), F.lit(num_partitions - 1))
    )
    salted_df = df.withColumn("_lane", salt)
    replicated_df = lookup_df.withColumn(
        "_lane", F.explode(hot_key_salts.otherwise(F.array(hash_partition)))
    )
    if hot:
        # Duplicates compress so well that size-based coalescing would merge the salted partitions.
        salted_df, replicated_df = (
            side.repartitionById(num_partitions, "_lane")
            for side in (salted_df, replicated_df)
        )
    return salted_df.join(replicated_df, [*keys, "_lane"], "left").select(
        *df.columns, *lookup_cols
    )
