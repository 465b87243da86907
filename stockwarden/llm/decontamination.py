"""Benchmark contamination detection using suffix arrays over the training corpus.

The corpus is not shuffled. Each task splits its documents into shards, builds a word-level suffix
array per shard, and binary-searches it for every benchmark suffix. The benchmark is sent to the
tasks in size-bounded pages. It usually fits in one; each extra page costs another corpus scan.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwarden.llm.arrays import (
    to_list_array,
    find_item_indices,
    offsets_to_item_indices,
    concat_ranges,
    build_span_lists,
    to_struct_array,
)
from stockwarden.llm.suffix_array import (
    common_prefix_lengths,
    find_insertion_points,
    suffix_array,
    concat_with_separators,
)
from stockwarden.llm.texts import (
    ALPHANUMERIC,
    iter_chunks,
    apply_in_chunks,
    split_words,
    text_bytes,
    row_struct,
    lookup_word_ids,
)
from stockwarden.sources.scratch import materialize

SHARD_BYTES = 4 << 20
PAGE_BYTES = 4 << 20
_HITS_SCHEMA = (
    "n_words long, spans array<struct<start: long, end: long>>, item_ids array<string>"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    page_bytes: int = PAGE_BYTES,
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, spans, item_ids`` for each ``doc_id, text`` row.

    The benchmark has columns ``item_id, text``. A window is ``window`` consecutive words of an
    item, or the entire item if it is shorter. A word is a hit if it falls within a matching window.
    ``spans`` holds half-open ranges of hits, and ``item_ids`` the matching items as sorted strings.

    In both inputs, null and empty texts have no words and long texts are not truncated. Every row
    gets a result regardless of its id, including duplicates. Items that share an id are listed
    once, and a null item id is reported as an empty string. Other columns are ignored.
    """
    results = _search_documents(
        documents.select("doc_id", "text"), benchmark, window, page_bytes
    )
    hit_count = _count_covered_positions(F.col("spans")).alias("n_hit")
    return results.select("row.doc_id", "n_words", hit_count, "spans", "item_ids")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    page_bytes: int = PAGE_BYTES,
) -> DataFrame:
    """Return the rows for which ``find_contamination`` finds no hits, preserving all columns."""
    results = _search_documents(documents, benchmark, window, page_bytes)
    return results.filter(F.size("spans") == 0).select("row.*")


def find_longest_matches(
    documents: DataFrame, benchmark: DataFrame, page_bytes: int = PAGE_BYTES
) -> DataFrame:
    """Return each item's longest exact match as ``item_id, words, item_word, doc_id, doc_word``.

    The last three columns locate the match using zero-based word offsets. Ties are broken
    arbitrarily. Items that share no words with the corpus are omitted.
    """

    def search_partition(
        batches: Iterator[pa.RecordBatch], page: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"], SHARD_BYTES):
                result = _search_shard(batch["text"][chunk], page)
                order = np.lexsort([-result.matched, result.item])
                best_idx = order[np.unique(result.item[order], return_index=True)[1]]
                best_idx = best_idx[result.matched[best_idx] > 0]
                doc_idx = find_item_indices(result.offsets, result.places[best_idx])
                yield pa.record_batch(
                    {
                        "item_id": page["item_id"]
                        .combine_chunks()
                        .take(result.item[best_idx]),
                        "words": result.matched[best_idx],
                        "item_word": result.item_word[best_idx],
                        "doc_id": batch["doc_id"][chunk].take(doc_idx),
                        "doc_word": result.places[best_idx] - result.offsets[doc_idx],
                    }
                )

    texts = documents.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    schema = "item_id string, words long, item_word long, doc_id long, doc_word long"
    best_match = F.max(F.struct("words", "item_word", "doc_id", "doc_word")).alias(
        "best"
    )
    page_matches = (
        materialize(
            texts.mapInArrow(partial(search_partition, page=page), schema)
            .groupBy("item_id")
            .agg(best_match)
        )
        for page in _paginate_benchmark(benchmark, page_bytes)
    )
    longest_matches = (
        reduce(DataFrame.union, page_matches)
        .groupBy("item_id")
        .agg(F.max("best").alias("best"))
    )
    return longest_matches.select("item_id", "best.*")


def _paginate_benchmark(benchmark: DataFrame, page_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition the distinct items into one or more pages of roughly ``page_bytes`` each."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items = benchmark.select(
        item_id.alias("item_id"), text_bytes().alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length("text") + F.octet_length("item_id"))).first()[0]
        or 1
    )
    n_pages = -(-total_bytes // page_bytes)
    for page_idx in range(n_pages):
        yield items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_pages)) == page_idx
        ).toArrow()


def _search_documents(
    documents: DataFrame, benchmark: DataFrame, window: int, page_bytes: int
) -> DataFrame:
    """Return each ``row`` with ``n_words``, plus ``spans`` and ``item_ids`` merged across pages."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    rows = documents.select(
        row_struct(), F.array().alias("spans"), F.array().alias("item_ids")
    )
    for page_idx, page in enumerate(_paginate_benchmark(benchmark, page_bytes)):
        find_page_hits = partial(_find_hits, page=page, window=window)
        hits = apply_in_chunks(
            find_page_hits,
            _HITS_SCHEMA,
            [F.col("row.text").cast("binary")],
            max_bytes=SHARD_BYTES,
        )
        rows_with_hits = (materialize(rows) if page_idx else rows).withColumn(
            "found", hits
        )
        rows = rows_with_hits.select(
            "row",
            "found.n_words",
            F.sort_array(F.concat("spans", "found.spans")).alias("spans"),
            F.sort_array(F.array_union("item_ids", "found.item_ids")).alias("item_ids"),
        )
    return rows


def _count_covered_positions(spans: Column) -> Column:
    """Count the distinct positions covered by sorted, possibly overlapping spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        newly_covered = max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(
            max_end.alias("reach"), (acc["total"] + newly_covered).alias("total")
        )

    initial = F.expr("named_struct('reach', 0L, 'total', 0L)")
    return F.aggregate(spans, initial, merge_span)["total"]


class _ShardSearchResult(NamedTuple):
    """A shard's suffix array and its longest match for each benchmark suffix."""

    shard: np.ndarray
    offsets: np.ndarray  # document offsets within the shard
    suffixes: np.ndarray
    patterns: np.ndarray  # benchmark encoded with the shard's vocabulary
    starts: np.ndarray  # start offset of each benchmark suffix in ``patterns``
    item: np.ndarray  # item index of each suffix
    item_word: np.ndarray  # word offset of the suffix within its item
    matched: np.ndarray  # length of the longest match, in words
    places: np.ndarray  # position of that match in the shard


def _search_shard(texts: pa.Array, page: pa.Table) -> _ShardSearchResult:
    doc_words = split_words(texts, ALPHANUMERIC)
    benchmark_words = split_words(page["text"], ALPHANUMERIC)
    encoded = doc_words.strings().dictionary_encode()
    shard, offsets = concat_with_separators(
        encoded.indices.to_numpy(), doc_words.offsets
    )
    suffixes = suffix_array(shard)

    word_ids = lookup_word_ids(benchmark_words.strings(), encoded.dictionary)
    word_ids[word_ids < 0] = len(encoded.dictionary)
    patterns, item_starts = concat_with_separators(word_ids, benchmark_words.offsets)
    item_idx = offsets_to_item_indices(benchmark_words.offsets)
    starts = np.arange(len(item_idx)) + item_idx
    lengths = item_starts[item_idx + 1] - 1 - starts
    # The longest match is adjacent to the suffix's insertion point in the suffix array.
    insertion_points = find_insertion_points(shard, suffixes, patterns, starts, lengths)
    neighbours = suffixes[
        np.clip([insertion_points - 1, insertion_points], 0, len(suffixes) - 1)
    ]
    prev_lcp, next_lcp = (
        common_prefix_lengths(shard, positions, patterns, starts, lengths)
        for positions in neighbours
    )
    longest_matches = np.maximum(prev_lcp, next_lcp), np.where(
        prev_lcp > next_lcp, *neighbours
    )
    item_word = starts - item_starts[item_idx]
    return _ShardSearchResult(
        shard,
        offsets,
        suffixes,
        patterns,
        starts,
        item_idx,
        item_word,
        *longest_matches,
    )


def _find_hits(texts: pa.Array, page: pa.Table, window: int) -> pa.Array:
    """Find all occurrences of the benchmark windows that have a full match in the shard."""
    result = _search_shard(texts, page)
    widths = np.minimum(np.bincount(result.item), window)[result.item]
    is_match = result.matched >= widths
    search_args = (
        result.shard,
        result.suffixes,
        result.patterns,
        result.starts[is_match],
        widths[is_match],
    )
    match_ranges = [
        find_insertion_points(*search_args),
        find_insertion_points(*search_args, after=True),
        widths[is_match],
    ]
    # Deduplicate repeated benchmark windows so that each is located only once.
    (low, high, width), window_idx = np.unique(
        match_ranges, axis=1, return_inverse=True
    )

    positions = result.suffixes[concat_ranges(low, high - low)]
    doc_idx = find_item_indices(result.offsets, positions)
    hit_window_idx = np.repeat(np.arange(len(low)), high - low)
    starts = positions - result.offsets[doc_idx]
    spans = build_span_lists(
        doc_idx, starts, starts + width[hit_window_idx], len(texts)
    )

    hit_window_idx, doc_idx = np.divmod(
        np.unique(hit_window_idx * len(texts) + doc_idx), len(texts)
    )
    window_idx, item_idx = np.unique([window_idx, result.item[is_match]], axis=1)
    doc_counts = np.bincount(hit_window_idx, minlength=len(low))[window_idx]
    doc_idx = doc_idx[
        concat_ranges(np.searchsorted(hit_window_idx, window_idx), doc_counts)
    ]
    stride = max(len(page), 1)
    doc_idx, item_idx = np.divmod(
        np.unique(doc_idx * stride + np.repeat(item_idx, doc_counts)), stride
    )
    flat_item_ids = page["item_id"].combine_chunks().take(item_idx)
    item_ids = to_list_array(
        flat_item_ids, np.searchsorted(doc_idx, np.arange(len(texts) + 1))
    )
    return to_struct_array(
        n_words=np.diff(result.offsets) - 1, spans=spans, item_ids=item_ids
    )
