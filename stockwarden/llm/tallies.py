"""Compute corpus-wide counts for the words, shingles or anchors of each text.

Shuffling one row per occurrence would cost far more than shuffling the text itself. Instead, texts
are hash-partitioned into blocks of a few megabytes. Each block pre-aggregates its keys and sends
them as packed arrays to the buckets that own their hash ranges. Each bucket sums the counts and
returns them to every block in request order. Even a hot key costs only one entry per block.

With very many buckets, the arrays would shrink to single keys. In that case aggregation is
multi-level: each bucket serves a subset of the blocks, then acts as a block itself and sends its
partial sums to buckets with narrower hash ranges.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwarden.llm.arrays import (
    is_run_start,
    pack_binary,
    sort_with_indices,
    unpack_binary,
)
from stockwarden.operators.skew import get_shuffle_partitions

BLOCK_BYTES = 4 << 20
# Maximum buckets a block sends to. One aggregation level covers 64 GiB of text; two cover 1 PiB.
MAX_FAN_OUT = 1 << 14


class Occurrences(NamedTuple):
    """Key occurrences extracted from a block of texts."""

    keys: np.ndarray  # uniformly distributed 64-bit hashes
    offsets: np.ndarray  # offset of each text into the occurrences
    weights: np.ndarray | None = (
        None  # contribution of each to its key's count; defaults to 1
    )
    labels: np.ndarray | None = None  # 32-bit values, reduced to the minimum per key
    details: object = None  # extra data for ``apply_fn``; never shuffled


class CorpusTotals(NamedTuple):
    """Corpus-wide count and minimum label for the key of each occurrence."""

    counts: np.ndarray
    labels: np.ndarray | None


def choose_group_count(rows: DataFrame, total_size: int, target_size: int) -> int:
    """Return a group count for ``target_size``, using smaller groups if task slots would idle."""
    parallelism = min(
        get_shuffle_partitions(rows), math.ceil(16 * total_size / target_size)
    )
    return max(math.ceil(total_size / target_size), parallelism, 1)


def with_corpus_totals(
    rows: DataFrame,
    extract_fn: Callable[[pa.Table], Occurrences],
    apply_fn: Callable[[pa.Table, Occurrences, CorpusTotals], pa.Table],
    schema: str,
    key_type: type = np.uint64,
) -> DataFrame:
    """Call ``apply_fn`` with each block of rows, its occurrences and their corpus-wide totals.

    ``rows`` must have a binary ``text`` column. Blocks are assigned by a hash of all columns, which
    spreads out duplicate texts and keeps task retries deterministic. Setting ``key_type`` to
    ``np.uint32`` halves the shuffle size, but about one key in 10,000 collides with another. Counts
    are then upper bounds, though still consistent across all occurrences of a key.
    """
    total_bytes = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_blocks = choose_group_count(rows, total_bytes, BLOCK_BYTES)
    blocks = rows.withColumn(
        "block", F.pmod(F.xxhash64(*rows.columns), F.lit(num_blocks))
    )
    return _aggregate_and_apply(
        blocks, extract_fn, apply_fn, schema, key_type, ranges=1, senders=num_blocks
    )


def _aggregate_and_apply(
    blocks: DataFrame,
    extract_fn: Callable[[pa.Table], Occurrences],
    apply_fn: Callable[[pa.Table, Occurrences, CorpusTotals], pa.Table],
    schema: str,
    key_type: type,
    ranges: int,
    senders: int,
) -> DataFrame:
    """Run one aggregation level over ``ranges`` hash ranges, each spanning ``senders`` blocks."""
    fan_out = (
        senders if senders <= MAX_FAN_OUT else min(math.isqrt(senders) + 1, MAX_FAN_OUT)
    )
    next_ranges = ranges * fan_out
    next_senders = -(-senders // fan_out)
    shuffle_key_type = key_type if next_senders == 1 else np.uint64

    def build_requests(block: pa.Table) -> pa.Table:
        occurrences = extract_fn(block)
        block_id = block["block"][0].as_py()
        keys, totals, _ = _reduce_by_key(
            occurrences.keys, occurrences.weights, occurrences.labels
        )
        range_ids = ((keys >> 32) * np.uint64(next_ranges) >> 32).astype(np.int64)
        offsets = np.append(np.flatnonzero(is_run_start(range_ids)), len(keys))
        return pa.table(
            {
                "block": range_ids[offsets[:-1]] * next_senders
                + block_id % senders // fan_out,
                "asker": np.full(len(offsets) - 1, block_id),
                "keys": pack_binary(keys.astype(shuffle_key_type), offsets),
                **_pack_totals(totals, offsets),
            }
        )

    def unpack_requests(requests: pa.Table) -> Occurrences:
        return Occurrences(
            *unpack_binary(requests["keys"], shuffle_key_type),
            *_unpack_totals(requests),
        )

    def build_responses(
        requests: pa.Table, occurrences: Occurrences, totals: CorpusTotals
    ) -> pa.Table:
        routing_columns = {"block": requests["block"], "asker": requests["asker"]}
        return pa.table(
            {**routing_columns, **_pack_totals(totals, occurrences.offsets)}
        )

    def aggregate_requests(requests: pa.Table) -> pa.Table:
        occurrences = unpack_requests(requests)
        _, totals, inverse = _reduce_by_key(
            occurrences.keys, occurrences.weights, occurrences.labels
        )
        return build_responses(requests, occurrences, _take_totals(totals, inverse))

    def apply_totals(block: pa.Table, responses: pa.Table) -> pa.Table:
        occurrences = extract_fn(block)
        _, _, inverse = _reduce_by_key(occurrences.keys, None, None)
        return apply_fn(
            block,
            occurrences,
            _take_totals(_unpack_totals(responses.sort_by("block")), inverse),
        )

    totals_schema = "block long, asker long, counts binary, labels binary"
    buckets = blocks.groupBy("block").applyInArrow(
        build_requests, f"{totals_schema}, keys binary"
    )
    if next_senders == 1:
        responses = buckets.groupBy("block").applyInArrow(
            aggregate_requests, totals_schema
        )
    else:
        next_level_args = key_type, next_ranges, next_senders
        responses = _aggregate_and_apply(
            buckets, unpack_requests, build_responses, totals_schema, *next_level_args
        )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(apply_totals, schema)
    )


def _reduce_by_key(
    keys: np.ndarray, weights: np.ndarray | None, labels: np.ndarray | None
) -> tuple[np.ndarray, CorpusTotals, np.ndarray]:
    """Return the sorted distinct keys, their totals, and each input key's index among them."""
    keys, order = sort_with_indices(keys)
    is_start = is_run_start(keys)
    starts = np.flatnonzero(is_start)
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(is_start) - 1
    if weights is None:
        counts = np.diff(starts, append=len(keys))
    else:
        counts = np.add.reduceat(weights[order], starts, dtype=np.int64)
    min_labels = None if labels is None else np.minimum.reduceat(labels[order], starts)
    return keys[starts], CorpusTotals(counts, min_labels), inverse


def _take_totals(totals: CorpusTotals, indices: np.ndarray) -> CorpusTotals:
    return CorpusTotals(
        totals.counts[indices],
        None if totals.labels is None else totals.labels[indices],
    )


def _pack_totals(totals: CorpusTotals, offsets: np.ndarray) -> dict[str, pa.Array]:
    null_labels = pa.nulls(len(offsets) - 1, pa.binary())
    labels = (
        null_labels if totals.labels is None else pack_binary(totals.labels, offsets)
    )
    return {"counts": pack_binary(totals.counts, offsets), "labels": labels}


def _unpack_totals(packed: pa.Table) -> CorpusTotals:
    labels = (
        None
        if packed["labels"].null_count
        else unpack_binary(packed["labels"], np.uint32)[0]
    )
    return CorpusTotals(unpack_binary(packed["counts"], np.int64)[0], labels)
