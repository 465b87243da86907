"""Exact substring deduplication using run-length compressed indexes.

The corpus does not fit in one index, and scanning every text against every shard would be
quadratic. Instead, text is partitioned by content so all occurrences of a substring share a shard:

1. Each window of ``min_bytes`` has an anchor (minimizer): the minimum hash of its fixed-length
   substrings. Equal windows have equal anchors, so windows with a unique anchor are not indexed.
2. The remaining windows are routed to the shard of one document that contains their anchor. This
   keeps the windows of a copied passage in one segment and makes each shard highly repetitive.
3. Identical segments are indexed once. Oversized shards are repartitioned by anchor, then by longer
   anchors, and finally by whole windows, at which point only identical segments share a shard.
4. Each shard is indexed and scanned against its own index (``run_index``) to find the matches.

Anchors are only used for routing, so hash collisions cost time but never change the result.
Identical segments are detected by SHA-256.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwarden.llm.arrays import (
    GOLDEN_GAMMA,
    merge_spans,
    lengths_to_offsets,
    is_run_start,
    find_item_indices,
    offsets_to_item_indices,
    pack_binary,
    concat_ranges,
    mix64,
    build_span_lists,
    to_struct_array,
    segment_sums,
    unpack_binary,
)
from stockwarden.llm.run_index import repeated_windows
from stockwarden.llm.storage import materialize_and_clean_shuffles
from stockwarden.llm.suffix_array import concat_with_separators
from stockwarden.llm.tallies import (
    Occurrences,
    CorpusTotals,
    choose_group_count,
    with_corpus_totals,
)
from stockwarden.llm.texts import document_key, apply_in_chunks, text_bytes, row_struct
from stockwarden.operators.skew import join_lookup, get_shuffle_partitions

# Maximum number of windows per segment. Also the batch size for hashing windows.
_MAX_SEGMENT_WINDOWS = 1 << 15
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def remove_repeats(
    documents: DataFrame, min_bytes: int = 100, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Deduplicate substrings, returning ``doc_id, n_bytes, spans, kept`` per ``doc_id, text`` row.

    A UTF-8 byte is removed if it lies in a substring of ``min_bytes`` that also starts earlier,
    either in a document with a smaller ID or in the same text. ``spans`` holds the maximal removed
    ranges and ``kept`` the remaining bytes. Matches never cross document boundaries. Null text is
    treated as empty, and long texts are never truncated. Rows with the same ID and text count as
    one document and get the same result. Other ties are broken by a hash of the text, and null IDs
    sort last. Other columns are ignored. ``shard_bytes`` limits per-task memory and does not affect
    the result.
    """
    deduped = _remove_repeated_spans(
        documents.select("doc_id", "text"), min_bytes, shard_bytes
    )
    n_bytes = F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long")
    return deduped.select(
        "row.doc_id", n_bytes.alias("n_bytes"), "cut.spans", "cut.kept"
    )


def drop_repeated_passages(
    documents: DataFrame, min_bytes: int = 100, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove the spans found by ``remove_repeats`` from ``text``, preserving all other columns.

    Partially covered characters are removed entirely. Documents reduced to whitespace are dropped.
    Documents with nothing to remove, including null and empty ones, are returned unchanged.
    """
    deduped = _remove_repeated_spans(
        documents, min_bytes, shard_bytes, whole_characters=True
    )
    is_unchanged = F.size("cut.spans") == 0
    deduped_text = F.col("cut.kept").cast("string")
    text = F.when(is_unchanged, F.col("row.text")).otherwise(deduped_text)
    filtered = deduped.filter(is_unchanged | deduped_text.rlike(r"\S"))
    return filtered.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _remove_repeated_spans(
    documents: DataFrame, window: int, shard_bytes: int, whole_characters: bool = False
) -> DataFrame:
    """Return each input ``row`` with a ``cut`` struct of its merged spans and remaining bytes."""
    keyed = documents.select(row_struct(), document_key().alias("key"))
    spans = _find_repeated_spans(documents, window, shard_bytes)
    spans_by_key = spans.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("marks")
    )
    joined = keyed.join(materialize_and_clean_shuffles(spans_by_key), "key", "left")
    columns = [F.col("row.text").cast("binary"), F.col("marks")]
    remove_fn = partial(_remove_spans, whole_characters=whole_characters)
    result = apply_in_chunks(remove_fn, f"spans {_SPANS_SCHEMA}, kept binary", columns)
    return joined.select("row", result.alias("cut"))


def _find_repeated_spans(
    documents: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return ``key, start, end`` byte ranges covering all repeated windows. Ranges may overlap."""
    if window < 1:
        raise ValueError("min_bytes must be positive")
    full_texts = documents.select(document_key(), F.lit(0).cast("long"), text_bytes())
    pending = full_texts.toDF("key", "start", "text")
    short_anchor = -(-window // 2)
    long_anchor = -(-7 * window // 8)
    levels = [
        (short_anchor, True),
        (short_anchor, False),
        (long_anchor, False),
        (window, False),
    ]
    spans, shards = [], []
    for level, (anchor_bytes, by_holder) in enumerate(levels, 1):
        segments = _find_candidate_segments(pending, window, anchor_bytes, by_holder)
        distinct, duplicate_spans = _deduplicate_segments(segments)
        spans.append(duplicate_spans)
        shard_sizes = distinct.groupBy("shard").agg(F.sum("size").alias("load"))
        oversized = materialize_and_clean_shuffles(
            shard_sizes.filter(F.col("load") > shard_bytes)
        )
        if level == len(levels) or oversized.isEmpty():
            shards.append(distinct)
            break
        joined = join_lookup(distinct, oversized, ["shard"])
        shards.append(joined.filter("load IS NULL").drop("load"))
        pending = joined.filter("load IS NOT NULL").select("key", "start", "text")
    spans.append(
        _search_shards(reduce(DataFrame.unionByName, shards), window, shard_bytes)
    )
    return reduce(DataFrame.unionByName, spans)


def _find_candidate_segments(
    texts: DataFrame, window: int, anchor_bytes: int, by_holder: bool
) -> DataFrame:
    """Return segments of possibly repeated windows, each with the shard its windows map to."""
    segments = with_corpus_totals(
        texts.withColumn("holder", F.xxhash64("key")),
        partial(
            _find_anchor_runs,
            window=window,
            anchor_bytes=anchor_bytes,
            by_holder=by_holder,
        ),
        partial(
            _merge_anchor_runs,
            window=window,
            longest=_MAX_SEGMENT_WINDOWS if by_holder else window,
        ),
        "key string, start long, shard long, text binary",
        key_type=np.uint32,
    )
    digest = F.unhex(F.sha2("text", 256))
    return materialize_and_clean_shuffles(
        segments.withColumns({"digest": digest, "size": F.octet_length("text")})
    )


def _deduplicate_segments(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each distinct segment and the spans of its duplicates."""
    first = F.min(F.struct("key", "start", "shard", "size", "text")).alias("first")
    distinct = materialize_and_clean_shuffles(
        segments.groupBy("digest").agg(first).select("digest", "first.*")
    )
    position = F.struct("key", "start")
    first_positions = distinct.select("digest", position.alias("first"))
    duplicates = join_lookup(segments.drop("text"), first_positions, ["digest"]).filter(
        position != F.col("first")
    )
    return distinct, duplicates.select(
        "key", "start", F.expr("start + size").alias("end")
    )


def _search_shards(segments: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Index the shards, batching small ones, and return the spans of repeated windows."""

    def search(shards: pa.Table) -> pa.Table:
        shards = shards.sort_by([("key", "ascending"), ("start", "ascending")])
        symbols, offsets = concat_with_separators(
            *unpack_binary(shards["text"], np.uint8)
        )
        repeat_starts = repeated_windows(symbols, window)
        starts, ends = merge_spans(repeat_starts, repeat_starts + window)
        segment_idx = find_item_indices(offsets, starts)
        shift = shards["start"].to_numpy()[segment_idx] - offsets[segment_idx]
        keys = shards["key"].take(segment_idx)
        return pa.table({"key": keys, "start": starts + shift, "end": ends + shift})

    total_bytes = segments.agg(F.sum("size")).first()[0] or 0
    num_indexes = choose_group_count(segments, total_bytes, max(shard_bytes // 4, 1))
    bucketed = segments.select(
        "key",
        "start",
        "text",
        F.pmod(F.xxhash64("shard"), F.lit(num_indexes)).alias("index"),
    )
    # Indexing is expensive per byte, so set the partition count to stop AQE coalescing by size.
    partitioned = bucketed.repartition(
        max(num_indexes // 8, get_shuffle_partitions(segments)), "index"
    )
    return partitioned.groupBy("index").applyInArrow(
        search, "key string, start long, end long"
    )


def _sliding_reduce(values: np.ndarray, width: int, combine_fn: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered range at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine_fn(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    return (before ^ (before >> 29)) * GOLDEN_GAMMA + after


def _find_anchor_runs(
    block: pa.Table, window: int, anchor_bytes: int, by_holder: bool
) -> Occurrences:
    """Find runs of windows sharing an anchor. ``details`` holds run starts and window counts."""
    data, offsets = unpack_binary(block["text"], np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[
        np.maximum(offsets[1:] - window + 1, offsets[:-1])
    ] = True
    hash_lookup = mix64(np.arange(1, 257, dtype=np.uint64))
    keys = [np.zeros(0, np.uint64)]
    runs = [np.zeros((3, 0), np.int64)]
    for start in range(0, len(data) - window + 1, _MAX_SEGMENT_WINDOWS):
        byte_hashes = hash_lookup.take(
            data[start : start + _MAX_SEGMENT_WINDOWS + window - 1]
        )
        hashes = _sliding_reduce(byte_hashes, anchor_bytes, _combine_hashes)
        anchors = _sliding_reduce(hashes, window - anchor_bytes + 1, np.minimum)
        is_start = is_run_start(anchors) | is_boundary[start : start + len(anchors)]
        run_offsets = np.append(np.flatnonzero(is_start), len(anchors))
        # In periodic text, an anchor can leave the window while an identical one remains inside.
        recurrences = np.flatnonzero(
            (hashes[: len(anchors) - 1] == anchors[:-1]) & ~is_start[1:]
        )
        weights = 1 + np.diff(np.searchsorted(recurrences, run_offsets))
        keys.append(anchors[run_offsets[:-1]])
        runs.append(np.stack([start + run_offsets[:-1], np.diff(run_offsets), weights]))

    keys = np.concatenate(keys)
    runs = np.concatenate(runs, axis=1)
    text_idx = find_item_indices(offsets, runs[0])
    in_bounds = runs[0] + window <= offsets[text_idx + 1]
    keys = mix64(keys[in_bounds])
    runs = runs[:, in_bounds]
    text_idx = text_idx[in_bounds]
    segment_ids = (
        block["holder"].to_numpy()[text_idx]
        ^ (runs[0] - offsets[text_idx]) // _MAX_SEGMENT_WINDOWS
    )
    labels = mix64(segment_ids.view(np.uint64)).astype(np.uint32) if by_holder else None
    return Occurrences(
        keys, np.searchsorted(runs[0], offsets), runs[2], labels, runs[:2]
    )


def _merge_anchor_runs(
    block: pa.Table, found: Occurrences, totals: CorpusTotals, window: int, longest: int
) -> pa.Table:
    """Merge adjacent same-shard runs of repeated anchors, up to ``longest`` windows per segment."""
    data, offsets = unpack_binary(block["text"], np.uint8)
    is_repeated = totals.counts > 1
    text_idx = offsets_to_item_indices(found.offsets)
    shard_ids = (found.keys if found.labels is None else totals.labels).astype(np.int64)
    group_offsets = np.append(
        np.flatnonzero(is_run_start(text_idx, is_repeated, shard_ids)), len(text_idx)
    )
    window_counts = segment_sums(found.details[1] * is_repeated, group_offsets)
    num_segments = -(-window_counts // longest)
    run_idx = np.repeat(group_offsets[:-1], num_segments)
    shift = longest * concat_ranges(np.zeros_like(num_segments), num_segments)
    starts = found.details[0][run_idx] + shift
    text_idx = text_idx[run_idx]
    ends = (
        starts
        + np.minimum(np.repeat(window_counts, num_segments) - shift, longest)
        + window
        - 1
    )
    content = (
        data[start:end].tobytes() for start, end in zip(starts.tolist(), ends.tolist())
    )
    return pa.table(
        {
            "key": block["key"].take(text_idx),
            "start": block["start"].to_numpy()[text_idx] + starts - offsets[text_idx],
            "shard": shard_ids[run_idx],
            "text": pa.array(content, pa.binary()),
        }
    )


def _remove_spans(texts: pa.Array, marks: pa.Array, whole_characters: bool) -> pa.Array:
    data, offsets = unpack_binary(texts, np.uint8)
    starts, ends = (field.to_numpy() for field in marks.flatten().flatten())
    text_idx = offsets_to_item_indices(
        lengths_to_offsets(pc.list_value_length(marks).fill_null(0).to_numpy())
    )
    spans = build_span_lists(text_idx, starts, ends, len(texts))
    shift = offsets[offsets_to_item_indices(spans.offsets.to_numpy())]
    keep_mask = np.ones(len(data), bool)
    for start, end in zip(
        *(field.to_numpy() + shift for field in spans.flatten().flatten())
    ):
        keep_mask[start:end] = False
    if whole_characters and len(shift):
        is_char_start = data & 0xC0 != 0x80
        is_char_start[offsets[:-1][np.diff(offsets) > 0]] = True
        char_offsets = np.append(np.flatnonzero(is_char_start), len(data))
        keep_mask = np.repeat(
            np.logical_and.reduceat(keep_mask, char_offsets[:-1]), np.diff(char_offsets)
        )
    return to_struct_array(
        spans=spans,
        kept=pack_binary(
            data[keep_mask], lengths_to_offsets(segment_sums(keep_mask, offsets))
        ),
    )
