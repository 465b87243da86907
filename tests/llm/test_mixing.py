"""Tests for source mixing: capped targets, min-cost max-flow routing and document sampling."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from stockwarden.llm.mixing import (
    compute_capped_targets,
    mix_sources,
    route_words,
    weights_in_turn,
)
from tests.llm.corpora import documents, edge_case_rows, generate_text, spaced_words
from tests.support import assert_same_rows


def test_shortfall_from_capped_sources_is_redistributed():
    sizes = {"a": 1000, "b": 130, "c": 10, None: 0}
    weights = {"a": 1, "b": 2, "c": 3, None: 1}
    assert compute_capped_targets(sizes, weights, 1140, 3) == {
        "a": 720,
        "b": 390,
        "c": 30,
        None: 0,
    }


@pytest.mark.parametrize("seed", range(25))
def test_routing_matches_brute_force_min_cost_max_flow(seed):
    rng = random.Random(seed)
    capacities = {
        pattern: rng.choice([4, 8]) for pattern in [("a", "b"), ("a",), ("b",)]
    }
    quotas = {source: rng.randint(0, 20) for source in "ab"}

    def compute_objective(allocation):
        usage = zip(capacities.values(), allocation)
        return sum(allocation), -sum(
            4 * i // size for size, num_words in usage for i in range(num_words)
        )

    def iter_feasible_allocations():
        splits = [
            [(x, y) for x in range(q + 1) for y in range(q - x + 1)]
            for q in quotas.values()
        ]
        for (shared_a, exclusive_a), (shared_b, exclusive_b) in product(*splits):
            allocation = shared_a + shared_b, exclusive_a, exclusive_b
            if all(n <= 2 * size for n, size in zip(allocation, capacities.values())):
                yield allocation

    flows = route_words(capacities, quotas, max_epochs=2)
    assert sum(flows.values(), Counter()) <= Counter(quotas)
    assert compute_objective([flow.total() for flow in flows.values()]) == max(
        map(compute_objective, set(iter_feasible_allocations()))
    )


def generate_corpus(sources):
    rng = random.Random(12)
    return [
        (n, generate_text(rng, rng.randint(1, 20)), "en", source)
        for n, source in enumerate(sources)
    ]


def count_sampled_words(mix):
    word_counts = Counter()
    for row in mix.documents().collect():
        word_counts[row.mix_source] += len(spaced_words(row.text))
    return word_counts


def test_sources_meet_targets_regardless_of_partitioning(either_spark):
    input_df = documents(
        either_spark,
        generate_corpus(["hot"] * 600 + ["b", "é", None] * 100 + ["tiny"] * 5),
    )
    mix = mix_sources(input_df, weights_in_turn)
    assert list(mix.sizes) == ["b", "hot", "tiny", "é", None]
    assert mix.targets["tiny"] == 3 * mix.sizes["tiny"]
    assert sum(mix.targets.values()) == pytest.approx(sum(mix.sizes.values()))
    word_counts = count_sampled_words(mix)
    assert all(
        abs(word_counts[source] - target) <= 10.5
        for source, target in mix.targets.items()
    )

    sampled_rows = mix.documents().collect()
    repartitioned_mix = mix_sources(input_df.repartition(7), weights_in_turn)
    assert_same_rows(repartitioned_mix.documents().collect(), sampled_rows)
    assert set(
        mix_sources(input_df, weights_in_turn, seed=1).documents().collect()
    ) != set(sampled_rows)


def test_shared_documents_are_assigned_to_avoid_oversampling(spark):
    memberships = ["rich"] * 100 + ["poor,rich"] * 90 + ["poor"] * 10 + [None]
    input_df = documents(
        spark, [(n, "one two", "en", sources) for n, sources in enumerate(memberships)]
    )
    mix = mix_sources(
        input_df, {"rich": 1, "poor": 1}, F.split("source", ","), share=200 / 201
    )
    counts = Counter(
        (row.source, row.mix_source, row.epoch) for row in mix.documents().collect()
    )
    assert counts == {
        ("rich", "rich", 0): 100,
        ("poor,rich", "poor", 0): 90,
        ("poor", "poor", 0): 10,
    }


def test_edge_case_rows_get_word_counts_and_empty_documents_are_not_sampled(spark):
    choices = mix_sources(
        documents(spark, edge_case_rows()), weights_in_turn
    ).choices.collect()
    expected = [(row[0], len(spaced_words(row[1]))) for row in edge_case_rows()]
    assert_same_rows([(choice.row.doc_id, choice.size) for choice in choices], expected)
    for choice in choices:
        if choice.row.source != "books":
            assert choice.uses == [choice.row.source] * (3 if choice.size else 0)


def test_empty_input(spark):
    mix = mix_sources(documents(spark, []), weights_in_turn)
    assert mix.targets == {} and mix.documents().collect() == []
