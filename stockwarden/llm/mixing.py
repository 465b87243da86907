"""Mix overlapping sources to target weights using minimum-cost flow.

A document may belong to several sources, and each use of it is attributed to one of them. Documents
are aggregated by membership pattern. Words then flow from patterns to source quotas at a cost that
increases with each repetition, so shared documents are allocated to minimize repeats. Finally, each
pattern's documents are concatenated in a seeded order, once per epoch, and the sources are assigned
consecutive ranges of that sequence.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwarden.llm.texts import NOT_SPACE, apply_in_chunks, split_words, text_bytes
from stockwarden.operators.ordered import running_sum, scan
from stockwarden.sources.scratch import materialize

type Source = str | None
type Pattern = tuple[Source, ...]
type Weights = Mapping[Source, float] | Callable[
    [Sequence[Source]], Mapping[Source, float]
]

# The flow is solved on the driver, with one graph node per pattern.
MAX_PATTERNS = 100_000
# The per-word cost increases this many times per epoch, which balances usage across patterns.
_COST_TIERS = 4
# Hash bits used at each level: to split a pattern into buckets ("lot") and a bucket into slices.
_BUCKET_BITS = 8


class MixPlan(NamedTuple):
    """Source sizes, targets and document assignments for a mix."""

    sizes: dict[Source, int]  # available word count per source
    targets: dict[Source, float]  # target word count per source
    choices: DataFrame  # ``row, size, uses``: document, word count, and the source of each use

    def documents(self) -> DataFrame:
        """Return one row per use of a document, with ``epoch`` and ``mix_source`` set."""
        uses_df = self.choices.select(
            "row", F.posexplode("uses").alias("epoch", "source")
        )
        tagged_row = (
            F.col("row")
            .withField("epoch", uses_df.epoch)
            .withField("mix_source", uses_df.source)
        )
        return uses_df.select(tagged_row.alias("row")).select("row.*")


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    sources: Column | None = None,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    keep: Sequence[str] = ("*",),
) -> MixPlan:
    """Plan a mix of ``doc_id, text`` rows totalling ``share`` times their word count.

    Words are split on ASCII whitespace. ``sources`` is an array column of each document's sources
    and defaults to its single ``source``. ``weights`` maps sources to weights, or is a callable
    that builds that mapping from the sources, sorted by code point with nulls last.

    Each target is capped at ``max_epochs`` times the source's size, and no document is used more
    than ``max_epochs`` times. If overlaps make the targets jointly infeasible, as many words as
    possible are routed. Documents are never split, so a source is off by at most one document per
    pattern that supplies it.

    Null is treated as a regular source. Documents with no words or no sources are never used, and
    empty input yields an empty mix. Every row counts as a document, regardless of its ID or any
    duplicates. The ``keep`` columns may have any names and are stored in the ``row`` struct.
    The selection depends on the seed and the rows, not on row order or partitioning.
    """
    sources_col = (
        F.array("source") if sources is None else F.coalesce(sources, F.array())
    )
    pattern = F.to_json(
        F.sort_array(F.array_distinct(sources_col.cast("array<string>")))
    )
    rows_df = documents.select(
        F.struct(*keep).alias("row"),
        pattern.alias("pattern"),
        apply_in_chunks(_count_words, "long", [text_bytes()]).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    )
    rows_df = rows_df.withColumn("slice", F.shiftright("draw", 64 - 2 * _BUCKET_BITS))
    slices_df = materialize(
        rows_df.groupBy("pattern", "slice").agg(F.sum("size").alias("words"))
    )

    pattern_totals = sorted(
        slices_df.groupBy("pattern").sum("words").take(MAX_PATTERNS + 1)
    )
    if len(pattern_totals) > MAX_PATTERNS:
        raise ValueError(
            f"more than {MAX_PATTERNS} patterns of membership; use coarser sources"
        )
    capacities = {
        tuple(json.loads(pattern_json)): n_words
        for pattern_json, n_words in pattern_totals
    }
    sizes = _source_sizes(capacities)
    weights = weights(list(sizes)) if callable(weights) else weights
    targets = compute_capped_targets(
        sizes, weights, share * sum(capacities.values()), max_epochs
    )
    flows = route_words(
        capacities, {s: round(t) for s, t in targets.items()}, max_epochs
    )

    plan_rows = [
        (
            pattern_json,
            n_words,
            list(flows[pattern]),
            np.cumsum(list(flows[pattern].values())).tolist(),
        )
        for (pattern_json, n_words), pattern in zip(pattern_totals, capacities)
    ]
    schema = "pattern string, length long, takers array<string>, ends array<long>"
    plan_df = documents.sparkSession.createDataFrame(plan_rows, schema)
    return MixPlan(
        sizes, targets, _assign_sources(rows_df, slices_df, plan_df, max_epochs)
    )


def weights_in_turn(sources: Sequence[Source]) -> dict[Source, float]:
    """Assign the weights 1, 2 and 3 to sources in round-robin order."""
    return {source: index % 3 + 1 for index, source in enumerate(sources)}


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_epochs: int,
) -> dict[Source, float]:
    """Allocate ``total`` by weight, redistributing any excess over a source's cap to the rest."""
    positive_weights = {s: Fraction(weights[s]) for s in sizes if weights.get(s, 0) > 0}
    remaining_words = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    targets = dict.fromkeys(sizes, 0.0)
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        target = min(
            remaining_words * positive_weights[source] / remaining_weight,
            max_epochs * sizes[source],
        )
        remaining_words = remaining_words - target
        remaining_weight = remaining_weight - positive_weights[source]
        targets[source] = float(target)
    return targets


def route_words(
    capacities: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Pattern, Counter[Source]]:
    """Compute a min-cost max-flow from patterns to sources using successive shortest paths.

    Each pattern has parallel incoming arcs of increasing cost, one per cost tier of each epoch.
    All other arcs have zero cost, so any path from the cheapest arc that still has an augmenting
    path is a shortest path.
    """
    remaining_quotas = dict(quotas)
    flows: dict[Source, Counter[Pattern]] = defaultdict(Counter)
    blocked_patterns: set[Pattern] = set()
    for tier in range(max_epochs * _COST_TIERS):
        for pattern, n_words in capacities.items():
            supply = n_words * (tier + 1) // _COST_TIERS - n_words * tier // _COST_TIERS
            while supply and (
                path := _find_augmenting_path(
                    pattern, remaining_quotas, flows, blocked_patterns
                )
            ):
                reverse_arcs = list(zip(path[1::2], path[2::2]))
                bottleneck = min(
                    supply,
                    remaining_quotas[path[-1]],
                    *(flows[s][p] for s, p in reverse_arcs),
                )
                for supplying_pattern, source in zip(path[::2], path[1::2]):
                    flows[source][supplying_pattern] += bottleneck
                for source, rerouted_pattern in reverse_arcs:
                    flows[source][rerouted_pattern] -= bottleneck
                supply -= bottleneck
                remaining_quotas[path[-1]] -= bottleneck
    return {p: +Counter({source: flows[source][p] for source in p}) for p in capacities}


def _find_augmenting_path(
    start: Pattern,
    remaining_quotas: Mapping[Source, int],
    flows: Mapping[Source, Counter[Pattern]],
    blocked_patterns: set[Pattern],
) -> list:
    """Find a path of alternating patterns and sources ending at a source with remaining quota.

    A saturated source can accept more flow from one pattern by rerouting another's. Patterns with
    no augmenting path will never gain one, so they are added to ``blocked_patterns``.
    """
    queue = deque([[start]])
    visited_patterns = {start}
    visited_sources = set()
    while queue:
        path = queue.popleft()
        if unsaturated := [source for source in path[-1] if remaining_quotas[source]]:
            return [*path, unsaturated[0]]
        for source in (source for source in path[-1] if source not in visited_sources):
            visited_sources.add(source)
            for pattern, flow in flows[source].items():
                if (
                    flow
                    and pattern not in visited_patterns
                    and pattern not in blocked_patterns
                ):
                    visited_patterns.add(pattern)
                    queue.append([*path, source, pattern])
    blocked_patterns |= visited_patterns
    return []


def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array(np.diff(split_words(texts, NOT_SPACE).offsets))


def _source_sizes(capacities: Mapping[Pattern, int]) -> dict[Source, int]:
    sizes: Counter[Source] = Counter()
    for pattern, n_words in capacities.items():
        sizes.update(dict.fromkeys(pattern, n_words))
    return {
        source: sizes[source] for source in sorted(sizes, key=lambda s: (s is None, s))
    }


def _assign_bucket_offsets(lots: pa.Table) -> pa.Table:
    """Add each bucket's word ``offset`` within a single pattern's document sequence.

    Buckets follow the seeded order, but one that would cross a range boundary is deferred until
    after those that still fit. This keeps a long document from pushing a source off its target.
    """
    lots = lots.sort_by("lot")
    bucket_sizes = lots["words"].to_pylist()
    total_words = lots["length"][0].as_py()
    boundaries = sorted(end % total_words for end in lots["ends"][0].as_py())
    offsets, next_offset = {}, 0
    for boundary, bucket in product(
        [*boundaries, total_words], range(len(bucket_sizes))
    ):
        if bucket not in offsets and next_offset + bucket_sizes[bucket] <= boundary:
            offsets[bucket], next_offset = (
                next_offset,
                next_offset + bucket_sizes[bucket],
            )
    return lots.append_column(
        "offset", pa.array(map(offsets.get, range(len(bucket_sizes))))
    )


def _assign_sources(
    rows_df: DataFrame, slices_df: DataFrame, plan_df: DataFrame, max_epochs: int
) -> DataFrame:
    """Assign each use of a document to the source whose range contains the document's midpoint."""
    slices_df = slices_df.withColumn("lot", F.shiftright("slice", _BUCKET_BITS))
    buckets_df = slices_df.groupBy("pattern", "lot").agg(F.sum("words").alias("words"))
    # Safe to broadcast: the plan has at most MAX_PATTERNS rows.
    buckets_df = buckets_df.join(F.broadcast(plan_df), "pattern")
    schema = buckets_df.withColumn("offset", F.col("words")).schema
    buckets_df = (
        buckets_df.groupBy("pattern")
        .applyInArrow(_assign_bucket_offsets, schema)
        .drop("words")
    )
    cumulative_words = F.sum("words").over(
        Window.partitionBy("pattern", "lot").orderBy("slice")
    )
    offsets_df = slices_df.withColumn("within", cumulative_words - F.col("words")).join(
        buckets_df, ["pattern", "lot"]
    )
    running_totals_df = scan(
        rows_df,
        ["pattern", "slice"],
        ["draw", "size"],
        {"reached": running_sum("size")},
    )
    positions_df = running_totals_df.join(offsets_df, ["pattern", "slice"])
    positions_df = positions_df.withColumn(
        "middle", F.expr("offset + within + reached - size / 2")
    )

    def get_range_index(epoch: int) -> Column:
        position = F.col("middle") + epoch * F.col("length")
        return F.size(F.filter("ends", lambda end: end <= position))

    range_indices = F.array(*map(get_range_index, range(max_epochs)))
    valid_indices = F.filter(
        range_indices, lambda index: (index < F.size("ends")) & (F.col("size") > 0)
    )
    assigned_sources = F.transform(valid_indices, lambda index: F.get("takers", index))
    return positions_df.select("row", "size", assigned_sources.alias("uses"))
