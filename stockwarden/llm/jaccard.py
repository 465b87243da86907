"""Near-duplicate detection by exact Jaccard join on word shingles (PPJoin+, Xiao et al., 2008).

Shingles are sorted by ascending corpus frequency. Two sets can only reach the threshold if their
prefixes in that order overlap, so candidate pairs are generated by joining on prefix shingles.
Length, positional and suffix filters prune the candidates; each remaining pair is verified once.

Duplicate clusters are not expanded into all pairs. Identical sets are deduplicated before the join.
Sets that share a prefix shingle are first compared with one representative, which connects most
near duplicates, and the full join then considers only sets that are not yet connected. The
resulting components match those of the full similarity graph; ``jaccard_join`` returns its edges
(links). Shingles are compared by 56-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwarden.llm import tiles
from stockwarden.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    mix64,
    segment_sums,
)
from stockwarden.llm.components import connected_components
from stockwarden.llm.storage import materialize_and_clean_shuffles
from stockwarden.llm.tallies import Occurrences, CorpusTotals, with_corpus_totals
from stockwarden.llm.texts import (
    NOT_SPACE,
    iter_chunks,
    document_key,
    split_words,
    text_bytes,
    row_struct,
)
from stockwarden.operators.skew import find_hot_keys_per_key_set, join_lookup

_HASH_BITS = 56
# Sentinel root shared by all sets that are not connected to any other set.
_UNIQUE_SHINGLE = -1
# A component uses tiled comparison if it has more than _SMALL_GROUP_SETS sets and the prefix join
# would produce at least one row per _PAIRS_PER_CANDIDATE pairs.
_SMALL_GROUP_SETS = 16
_PAIRS_PER_CANDIDATE = 16


class JaccardJoin(NamedTuple):
    """Equivalence classes of documents with identical shingle sets, and all links between them."""

    members: DataFrame  # ``doc_id, n_shingles, class_id, n_links`` for each document
    links: DataFrame  # ``left_id, right_id, similarity`` once per pair of classes


def jaccard_join(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    components: bool = False,
) -> JaccardJoin:
    """Return all links in the ``jaccard_components`` graph, grouping identical sets into classes.

    A class is identified by its smallest document id. Each link lists the smaller id first, with
    nulls last. ``n_links`` counts the other rows linked to a row, including its duplicates. Edge
    cases are handled as in ``jaccard_components``; a text with no words forms its own class. If
    ``components`` is true, ``members`` also includes ``component_id``.

    Distinct but mutually similar texts produce one link per pair. ``members`` counts those links in
    tiles, and they are only expanded into rows if ``links`` is evaluated. If only the clusters are
    needed, ``jaccard_components`` finds them without comparing all those pairs.
    """
    share = _threshold_to_fraction(shingle_words, threshold)
    rows, sets = _build_ordered_sets(documents, shingle_words, share)
    assignments = _assign_components(sets, share)
    linked_sets = sets.join(
        assignments.filter("sets > 1").select("node", "root", "blocks"), "node"
    )
    dense = materialize_and_clean_shuffles(linked_sets.filter("blocks IS NOT NULL"))
    sparse = linked_sets.filter("blocks IS NULL")

    postings = _build_prefix_postings(sparse, share).withColumn(
        "root", F.lit(_UNIQUE_SHINGLE)
    )
    candidates = materialize_and_clean_shuffles(
        _find_cross_component_pairs(materialize_and_clean_shuffles(postings), share)
    )
    links = _verified(candidates, sets, share)
    for side in ("left", "right"):
        side_lookup = sets.select("node", "doc_id", "copies").toDF(
            side, f"{side}_id", f"{side}_copies"
        )
        links = join_lookup(materialize_and_clean_shuffles(links), side_lookup, [side])
    links = materialize_and_clean_shuffles(links)

    link_counts = links.select("left", "right_copies").union(
        links.select("right", "left_copies")
    )
    link_counts = link_counts.union(sets.select("node", F.col("copies") - 1)).toDF(
        "node", "others"
    )
    link_counts = link_counts.union(tiles.count_links(dense, share))
    degrees = link_counts.groupBy("node").agg(F.sum("others").alias("n_links"))
    classes = assignments.select("node", "digest", "class_id", "first_id").join(
        degrees, "node"
    )
    extra_columns = (
        [F.coalesce("first_id", "doc_id").alias("component_id")] if components else []
    )
    members = join_lookup(rows.drop("tokens"), classes, ["digest"]).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.zeroifnull("n_links").alias("n_links"),
        *extra_columns,
    )
    links = links.select("left_id", "right_id", "similarity").union(
        tiles.links(dense, share)
    )
    sorted_ids = F.array_sort(F.array("left_id", "right_id"))
    endpoints = sorted_ids[0].alias("left_id"), sorted_ids[1].alias("right_id")
    return JaccardJoin(members, links.select(*endpoints, "similarity"))


def jaccard_components(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for each ``doc_id, text`` row.

    Texts are split on ASCII whitespace, with A-Z lowercased. Documents are linked if the Jaccard
    similarity of their shingle sets is at least ``threshold``, and ``component_id`` is the smallest
    id in the connected component. A text shorter than ``shingle_words`` forms a single shingle.
    Null texts and texts with no words have no shingles and no links. Texts are never truncated.
    Duplicate rows and duplicate or null ids each produce an output row; null ids are ignored when
    choosing the smallest id. Other columns are ignored.
    """
    grouped = _group_documents(documents, shingle_words, threshold)
    return grouped.select("doc_id", F.col("size").alias("n_shingles"), "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    Rows with the same id and text are deduplicated to one row. Other ties are broken by text hash.
    Documents with no words are never considered near duplicates and are kept.
    """
    duplicate_keys = (
        _group_documents(documents, shingle_words, threshold)
        .filter("key != first_key")
        .select("key")
    )
    rows = documents.select(row_struct(), document_key().alias("key"))
    other_columns = F.to_json(F.col("row").dropFields("text"))
    # Spark also applies the one-row window limit before the shuffle, so duplicates cause no skew.
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(other_columns))
    deduplicated = rows.withColumn("repeat", row_number).filter("repeat = 1")
    return deduplicated.join(duplicate_keys, "key", "left_anti").select("row.*")


def _threshold_to_fraction(shingle_words: int, threshold: float) -> Fraction:
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be in (0, 1], and a shingle needs at least one word"
        )
    return Fraction(threshold).limit_denominator(10_000)


def _build_ordered_sets(
    documents: DataFrame, shingle_words: int, share: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return each row's frequency-ordered set, and the distinct matchable sets with node ids."""
    texts = documents.select(
        document_key().alias("key"),
        F.col("doc_id").cast("long"),
        text_bytes().alias("text"),
    )
    rows = materialize_and_clean_shuffles(
        with_corpus_totals(
            texts,
            partial(_hash_shingles, width=shingle_words),
            partial(_sort_tokens_by_frequency, share=share),
            "key string, doc_id long, size long, digest binary, tokens array<long>",
            key_type=np.uint32,
        )
    )
    sets = materialize_and_clean_shuffles(
        rows.filter(F.col("digest").isNotNull())
        .groupBy("digest", "size")
        .agg(F.min("key"), F.min("doc_id"), F.first("tokens"), F.count("*"))
        .toDF("digest", "size", "key", "doc_id", "tokens", "copies")
        .withColumn("node", F.monotonically_increasing_id())
    )
    return rows, sets


def _group_documents(
    documents: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return each row's key, id and set size, with the minimum key and id of its component."""
    share = _threshold_to_fraction(shingle_words, threshold)
    rows, sets = _build_ordered_sets(documents, shingle_words, share)
    members = materialize_and_clean_shuffles(
        _with_roots(sets.drop("tokens"), _find_components(sets, share))
    )
    representatives = members.groupBy("root").agg(
        F.min("key").alias("first_key"), F.min("doc_id").alias("first_id")
    )
    component_lookup = join_lookup(members, representatives, ["root"]).select(
        "digest", "first_key", "first_id"
    )
    assignments = join_lookup(rows.drop("tokens"), component_lookup, ["digest"])
    return assignments.withColumn("component_id", F.coalesce("first_id", "doc_id"))


def _assign_components(sets: DataFrame, share: Fraction) -> DataFrame:
    """Return each set's ``node, digest, class_id`` and its component's ``root, first_id, sets``.

    Dense components, where prefix filtering prunes few pairs, also get a block count in ``blocks``.
    """
    classes = sets.select("node", "digest", "size", F.col("doc_id").alias("class_id"))
    members = materialize_and_clean_shuffles(
        _with_roots(classes, _find_components(sets, share))
    )
    component_stats = materialize_and_clean_shuffles(
        members.groupBy("root").agg(
            F.min("class_id").alias("first_id"),
            F.count("*").alias("sets"),
            tiles.block_count(F.count("*"), F.sum("size")).alias("blocks"),
        )
    )
    large_components = join_lookup(members, component_stats, ["root"]).filter(
        F.col("sets") > _SMALL_GROUP_SETS
    )
    postings = _build_prefix_postings(
        sets.join(large_components.select("node", "root"), "node"), share, "root"
    )
    posting_counts = postings.groupBy("root", "token").count()
    candidate_counts = posting_counts.groupBy("root").agg(
        F.sum(F.pow("count", 2)).alias("meetings")
    )
    is_dense = F.col("meetings") * _PAIRS_PER_CANDIDATE >= F.pow("sets", 2)
    component_lookup = component_stats.join(candidate_counts, "root", "left")
    component_lookup = component_lookup.withColumn(
        "blocks", F.when(is_dense, F.col("blocks"))
    ).drop("meetings")
    return materialize_and_clean_shuffles(
        join_lookup(members.drop("size"), component_lookup, ["root"])
    )


def _hash_shingles(block: pa.Table, width: int) -> Occurrences:
    """Return the distinct shingle hashes of each text."""
    keys, sizes = [], []
    for chunk in iter_chunks(block["text"]):
        words = split_words(block["text"][chunk], NOT_SPACE)
        hashes = np.append(words.hashes(), np.uint64(0))
        word_counts = np.diff(words.offsets)
        shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
        starts = concat_ranges(words.offsets[:-1], shingle_counts)
        ends = np.repeat(words.offsets[1:], shingle_counts)
        shingles = np.zeros(len(starts), np.uint64)
        for step in range(width):
            shingles = (
                shingles * GOLDEN_GAMMA
                + hashes[np.where(starts + step < ends, starts + step, -1)]
            )
        shingles = mix64(shingles)
        offsets = lengths_to_offsets(shingle_counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct_mask = is_run_start(shingles, ends)
        keys.append(shingles[distinct_mask])
        sizes.append(segment_sums(distinct_mask, offsets))
    return Occurrences(np.concatenate(keys), lengths_to_offsets(np.concatenate(sizes)))


def _sort_tokens_by_frequency(
    block: pa.Table, found: Occurrences, totals: CorpusTotals, share: Fraction
) -> pa.Table:
    """Encode each set's shared shingles as tokens sorted by frequency bucket, ``4 * log2(count)``.

    Shingles unique to one document sort first and cannot match, so only their count is kept. A set
    whose entire prefix is unique cannot reach the threshold, and gets a null digest and no tokens.
    """
    sizes = np.diff(found.offsets)
    is_shared = totals.counts > 1
    can_match = (
        segment_sums(is_shared, found.offsets) * share.denominator
        >= sizes * share.numerator
    )
    is_shared &= np.repeat(can_match, sizes)
    frequency_buckets = np.minimum(4 * np.log2(totals.counts[is_shared]), 127).astype(
        np.int64
    )
    tokens = frequency_buckets << _HASH_BITS | (
        found.keys[is_shared] >> (64 - _HASH_BITS)
    ).astype(np.int64)
    offsets = lengths_to_offsets(segment_sums(is_shared, found.offsets))
    digests = [None] * len(sizes)
    for row in np.flatnonzero(np.diff(offsets)):
        tokens[offsets[row] : offsets[row + 1]].sort()
        shingle_set = found.keys[found.offsets[row] : found.offsets[row + 1]]
        digests[row] = hashlib.blake2b(shingle_set, digest_size=16).digest()
    return pa.table(
        {
            "key": block["key"],
            "doc_id": block["doc_id"],
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "tokens": to_list_array(tokens, offsets),
        }
    )


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _find_components(sets: DataFrame, share: Fraction) -> DataFrame:
    """Return ``node, root`` for the connected components of the set similarity graph."""
    postings = _build_prefix_postings(sets, share)
    token_stats = postings.groupBy("token").agg(
        F.count("*").alias("holders"),
        F.min(F.struct(F.col("size") - F.col("rest"), "node", "size", "rest")).alias(
            "other"
        ),
    )
    representatives = token_stats.filter("holders > 1").select("token", "other")
    shared_postings = materialize_and_clean_shuffles(
        join_lookup(postings, representatives, ["token"]).filter(
            F.col("other").isNotNull()
        )
    )

    initial_pairs = materialize_and_clean_shuffles(
        _deduplicate_pairs(shared_postings.filter(_passes_candidate_filters(share)))
    )
    roots = connected_components(
        _verified(initial_pairs, sets, share).drop("similarity")
    )
    cross_component_pairs = _find_cross_component_pairs(
        materialize_and_clean_shuffles(
            _with_roots(shared_postings.drop("other"), roots)
        ),
        share,
    )
    remaining_pairs = materialize_and_clean_shuffles(
        cross_component_pairs.join(initial_pairs, ["left", "right"], "left_anti")
    )
    if remaining_pairs.isEmpty():
        return roots
    return connected_components(
        roots.union(_verified(remaining_pairs, sets, share).drop("similarity"))
    )


def _build_prefix_postings(sets: DataFrame, share: Fraction, *kept: str) -> DataFrame:
    """Return one row per prefix token; ``rest`` counts that token and all later ones in the set."""
    prefix_length = F.size("tokens") - _ceil_fraction(F.col("size"), share) + 1
    prefix = F.posexplode(F.slice("tokens", 1, prefix_length.cast("int"))).alias(
        "place", "token"
    )
    exploded = sets.select(
        "node", "size", *kept, F.size("tokens").alias("shared"), prefix
    )
    return exploded.select(
        "token", "node", "size", *kept, F.expr("shared - place").alias("rest")
    )


def _ceil_fraction(value: Column, share: Fraction) -> Column:
    """Compute ``ceil(value * share)`` using exact integer arithmetic."""
    dividend = value * share.numerator + share.denominator - 1
    return F.call_function("div", dividend, F.lit(share.denominator))


def _passes_candidate_filters(share: Fraction) -> Column:
    """Check the length and positional filters, assuming this is the pair's first common token."""
    sizes = F.col("size"), F.col("other.size")
    passes_length_filter = F.least(*sizes) >= _ceil_fraction(F.greatest(*sizes), share)
    min_overlap = _ceil_fraction(sizes[0] + sizes[1], share / (1 + share))
    return passes_length_filter & (F.least("rest", "other.rest") >= min_overlap)


def _deduplicate_pairs(candidates: DataFrame) -> DataFrame:
    """Deduplicate pairs, keeping both sets' suffix lengths at the earliest matching token."""
    sides = F.struct("node", "rest"), F.struct("other.node", "other.rest")
    left, right = F.least(*sides), F.greatest(*sides)
    return (
        candidates.filter("node != other.node")
        .groupBy(left["node"].alias("left"), right["node"].alias("right"))
        .agg(
            F.max(left["rest"]).alias("left_rest"),
            F.max(right["rest"]).alias("right_rest"),
        )
    )


def _find_cross_component_pairs(postings: DataFrame, share: Fraction) -> DataFrame:
    """Return all candidate pairs whose sets are not yet connected.

    The filters depend only on a posting's set size, position and component. Postings are bucketed
    by those values, and each bucket is tested once and expanded only if it passes. The bucketed
    side holds the smaller set of each pair, so it only needs the shorter indexing prefix.
    """
    bucket_key = F.struct("size", "rest", "root").alias("other")
    indexed = postings.filter(
        F.col("rest") >= _ceil_fraction(2 * F.col("size"), share / (1 + share))
    )
    buckets = materialize_and_clean_shuffles(
        indexed.select("token", bucket_key).distinct()
    )
    is_cross_component = (F.col("root") != F.col("other.root")) | (
        F.col("root") == _UNIQUE_SHINGLE
    )
    is_candidate = (
        is_cross_component
        & (F.col("size") >= F.col("other.size"))
        & _passes_candidate_filters(share)
    )
    matched_buckets = join_lookup(postings, buckets, ["token"]).filter(is_candidate)
    members = indexed.select("token", bucket_key, F.col("node").alias("member"))
    candidates = join_lookup(
        members, materialize_and_clean_shuffles(matched_buckets), ["token", "other"]
    ).filter("node IS NOT NULL")
    other_posting = F.col("other").withField("node", F.col("member"))
    return _deduplicate_pairs(candidates.withColumn("other", other_posting))


def _verified(pairs: DataFrame, sets: DataFrame, share: Fraction) -> DataFrame:
    """Return pairs that pass the suffix filter and meet the threshold, with their similarity."""
    for side, hot_keys in zip(
        ("left", "right"), find_hot_keys_per_key_set(pairs, ["left"], ["right"])
    ):
        side_lookup = sets.select("node", "size", "tokens").toDF(
            side, f"{side}_size", f"{side}_tokens"
        )
        pairs = join_lookup(pairs, side_lookup, [side], hot=hot_keys)

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        overlap_ratio = share / (1 + share)
        for batch in batches:
            total_sizes = batch["left_size"].to_numpy() + batch["right_size"].to_numpy()
            min_overlaps = -(
                -total_sizes * overlap_ratio.numerator // overlap_ratio.denominator
            )
            overlap_iter = map(
                _count_overlap,
                _iter_side_tokens(batch, "left"),
                _iter_side_tokens(batch, "right"),
                min_overlaps.tolist(),
            )
            overlaps = np.fromiter(overlap_iter, np.int64)
            endpoints = batch.select(["left", "right"])
            similarity = pa.array(overlaps / (total_sizes - overlaps))
            yield endpoints.append_column("similarity", similarity).filter(
                overlaps >= min_overlaps
            )

    return pairs.mapInArrow(verify_pairs, "left long, right long, similarity double")


def _iter_side_tokens(
    batch: pa.RecordBatch, side: str
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield the tokens and suffix start index for one side of each pair."""
    column = batch[f"{side}_tokens"]
    tokens = column.values.to_numpy()
    offsets = column.offsets.to_pylist()
    for (start, end), suffix_length in zip(
        pairwise(offsets), batch[f"{side}_rest"].to_pylist()
    ):
        yield tokens[start:end], end - start - suffix_length


def _count_overlap(
    left: tuple[np.ndarray, int], right: tuple[np.ndarray, int], needed: int
) -> int:
    """Count common tokens, or return 0 if the suffix filter bounds the overlap below ``needed``."""
    (left_tokens, left_split), (right_tokens, right_split) = left, right
    if (
        min(left_split, right_split)
        + overlap_bound(left_tokens[left_split:], right_tokens[right_split:])
        < needed
    ):
        return 0
    merged = np.concatenate([left_tokens, right_tokens])
    merged.sort(kind="stable")
    return int(np.count_nonzero(merged[1:] == merged[:-1]))


def overlap_bound(ours: np.ndarray, theirs: np.ndarray, depth: int = 2) -> int:
    """Upper-bound the overlap of two sorted sets by splitting both at a pivot (suffix filter)."""
    if not depth or not len(ours) or not len(theirs):
        return min(len(ours), len(theirs))
    pivot_idx = len(ours) // 2
    split_idx = int(theirs.searchsorted(ours[pivot_idx]))
    pivot_match = int(split_idx < len(theirs) and theirs[split_idx] == ours[pivot_idx])
    lower_half_bound = overlap_bound(ours[:pivot_idx], theirs[:split_idx], depth - 1)
    return (
        lower_half_bound
        + pivot_match
        + overlap_bound(
            ours[pivot_idx + 1 :], theirs[split_idx + pivot_match :], depth - 1
        )
    )
