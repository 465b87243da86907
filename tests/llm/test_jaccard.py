"""Tests for the Jaccard join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockwarden.llm import jaccard, queries, tiles
from stockwarden.llm.jaccard import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_join,
    overlap_bound,
)
from tests.llm.corpora import documents, edge_case_rows, generate_text, spaced_words
from tests.support import assert_same_rows


def shingle_sets(rows, width=5):
    sets = []
    for words in (spaced_words(row[1]) for row in rows):
        starts = range(max(len(words) - width + 1, bool(words)))
        sets.append({tuple(words[start : start + width]) for start in starts})
    return sets


def reference_jaccard_dedup(rows, width=5, threshold=Fraction(4, 5)):
    sets, labels = shingle_sets(rows, width), list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and overlap >= threshold * (len(sets[a]) + len(sets[b]) - overlap):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for row, label, shingles in zip(rows, labels, sets):
        ids = (
            other[0] for other, other_label in zip(rows, labels) if other_label == label
        )
        yield row[0], len(shingles), min(
            (n for n in ids if n is not None), default=None
        )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [generate_text(rng, 1)] * rng.randint(
            0, 1
        )
    return " ".join(words)


def test_components_match_reference_on_near_duplicates_and_edge_cases(either_spark):
    rng = random.Random(3)
    texts = [generate_text(rng, rng.randint(20, 120)) for _ in range(12)]
    for _ in range(200):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randint(0, 3)))
    rng.shuffle(texts)
    short_texts = ["one", "ONE ", "a b c", "a  B\nc", "a b c d", "É", "é"]
    rows = [*enumerate(texts + short_texts), *edge_case_rows(), (None, texts[0])]
    result = jaccard_components(documents(either_spark, rows)).collect()
    assert_same_rows(result, reference_jaccard_dedup(rows))


def test_join_returns_links_between_distinct_sets_and_link_counts_per_row(spark):
    rng = random.Random(20)
    texts = [generate_text(rng, rng.randint(40, 120)) for _ in range(6)]
    for _ in range(150):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randint(0, 2)))
    rows = [
        *enumerate(texts),
        *edge_case_rows(),
        (None, texts[0]),
        (None, f"{texts[1]} more"),
    ]
    sets = list(map(frozenset, shingle_sets(rows)))

    def similarity(left, right):
        return Fraction(len(left & right), len(left | right) or 1)

    def sort_nulls_last(ids):
        return sorted(ids, key=lambda doc_id: (doc_id is None, doc_id))

    class_ids = {
        shingles: sort_nulls_last(
            row[0] for row, s in zip(rows, sets) if s == shingles
        )[0]
        for shingles in sets
    }
    pairs = (
        (class_ids[a], class_ids[b], similarity(a, b))
        for a, b in combinations(class_ids, 2)
    )
    expected_links = [
        (*sort_nulls_last(pair), float(score))
        for *pair, score in pairs
        if 5 * score >= 4
    ]
    expected_members = [
        (
            (
                row[0],
                len(shingles),
                class_ids[shingles],
                sum(5 * similarity(shingles, other) >= 4 for other in sets) - 1,
            )
            if shingles
            else (row[0], 0, row[0], 0)
        )
        for row, shingles in zip(rows, sets)
    ]
    joined = jaccard_join(documents(spark, rows))
    assert len(expected_links) > 100
    assert_same_rows(joined.links.collect(), expected_links)
    assert_same_rows(joined.members.collect(), expected_members)


def test_job_counts_all_links_within_near_duplicate_group(spark, tmp_path):
    words = [f"w{i}" for i in range(120)]
    chain = [" ".join(words[start : start + 100]) for start in (0, 10, 20)]
    base_text = generate_text(random.Random(22), 100)
    near_duplicates = [f"{base_text} copy{i % 20}" for i in range(30)]
    rows = [*enumerate(chain + near_duplicates), (None, base_text), *edge_case_rows()]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    link_counts = (
        [1, 2, 1] + [30] * 31 + [int(row[0] == -3) for row in edge_case_rows()]
    )
    expected = [
        (*row, count)
        for row, count in zip(reference_jaccard_dedup(rows), link_counts, strict=True)
    ]
    result = queries.near_duplicate_groups(spark, str(tmp_path))
    assert result.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize("threshold", [0.6, 0.75])
def test_components_match_reference_when_hub_links_are_insufficient(spark, threshold):
    rng = random.Random(4)
    words = "abcdefghijklmnopqrstuv"
    rows = [(n, " ".join(rng.sample(words, rng.randint(2, 9)))) for n in range(300)]
    result = jaccard_components(documents(spark, rows), 1, threshold).collect()
    assert_same_rows(result, reference_jaccard_dedup(rows, 1, Fraction(str(threshold))))


def test_similarity_threshold_is_inclusive(spark):
    def make_text(num_shingles, prefix):
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 4))

    rows = enumerate(
        [
            make_text(100, "a"),
            make_text(80, "a"),
            make_text(100, "b"),
            make_text(79, "b"),
        ]
    )
    result = jaccard_components(documents(spark, rows)).collect()
    assert sorted(result) == [(0, 100, 0), (1, 80, 0), (2, 100, 2), (3, 79, 3)]


def test_large_near_duplicate_group_avoids_all_pairs_verification(spark, monkeypatch):
    verified_pairs = []
    original_verify = jaccard._verified

    def verify_spy(pairs, *args):
        verified_pairs.extend(pairs.select("left", "right").collect())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    base_text = generate_text(random.Random(5), 100)
    rows = [(doc_id, f"{base_text} copy{doc_id}") for doc_id in range(1500)]
    assert {
        row.component_id for row in jaccard_components(documents(spark, rows)).collect()
    } == {0}
    assert len(verified_pairs) == len(set(verified_pairs)) == 1499


def test_link_counting_uses_tiles_for_dense_groups_and_join_for_chains(
    spark, monkeypatch
):
    verified_counts = []
    original_verify = jaccard._verified

    def verify_spy(pairs, *args):
        verified_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    monkeypatch.setattr(tiles, "_BLOCK_SETS", 100)
    rng = random.Random(23)
    words = [f"w{i}" for i in range(1900)]
    base_text = generate_text(rng, 100)
    near_duplicates = [
        f"{apply_random_edits(rng, base_text, rng.randint(0, 2))} copy{n % 150}"
        for n in range(400)
    ]
    chain = [" ".join(words[start : start + 14]) for start in range(700)]
    long_texts = [" ".join(words[800:] + [f"copy{n}"]) for n in range(20)]
    rows = list(enumerate(near_duplicates + near_duplicates[:30] + chain + long_texts))
    sets = list(map(frozenset, shingle_sets(rows)))
    class_ids = set(map(sets.index, sets))
    link_counts = [0] * len(rows)
    expected_links = []
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(sets[a] & sets[b])
        union_size = len(sets[a] | sets[b])
        if 5 * overlap >= 4 * union_size:
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            expected_links += (
                [(a, b, overlap / union_size)] if {a, b} <= class_ids else []
            )

    joined = jaccard_join(documents(spark, rows))
    assert_same_rows(
        joined.members.select("doc_id", "n_links").collect(), enumerate(link_counts)
    )
    assert_same_rows(joined.links.collect(), expected_links)
    # Each text in the chain links to the next one and shares shingles with the next nine.
    assert len(chain) - 1 <= verified_counts[-1] <= 9 * len(chain) < len(expected_links)


def test_dedup_keeps_one_document_per_group_and_preserves_columns(spark):
    text = generate_text(random.Random(6), 80)
    input_df = documents(
        spark, [(7, text), (5, f"{text} more"), (None, text), *edge_case_rows()]
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert_same_rows(
        deduplicated_df.collect(),
        {row for row in input_df.collect() if row.text != text},
    )


def test_empty_input(spark):
    assert jaccard_components(documents(spark, [])).collect() == []
    assert [df.collect() for df in jaccard_join(documents(spark, []))] == [[], []]


@settings(deadline=None, database=None, derandomize=True)
@given(ours=st.sets(st.integers(0, 30)), theirs=st.sets(st.integers(0, 30)))
def test_suffix_filter_never_underestimates_overlap(ours, theirs):
    bound = overlap_bound(np.array(sorted(ours)), np.array(sorted(theirs)))
    assert len(ours & theirs) <= bound <= min(len(ours), len(theirs))
