"""Tests for substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import random
import re

import pytest

from stockwarden.llm.substring_dedup import drop_repeated_passages, remove_repeats
from tests.llm.corpora import documents, edge_case_rows, generate_text
from tests.support import assert_same_rows


def reference_substring_dedup(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda r: (r[0] is None, r[0] or 0)
    ):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [run.span() for run in re.finditer(b"\1+", duplicate_mask)]
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id, text] = doc_id, len(data), spans, deduplicated
    return [results[row[:2]] for row in rows]


def assert_matches_reference(spark, rows, window=100, **options):
    result = remove_repeats(documents(spark, rows), window, **options).collect()
    actual = [
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept)) for r in result
    ]
    assert_same_rows(actual, reference_substring_dedup(rows, window))


def generate_overlapping_documents(rng):
    texts = [
        generate_text(rng, rng.randint(5, 150), rng.choice(["en", "fr"]))
        for _ in range(15)
    ]
    for _ in range(120):
        parts = (
            rng.choice(texts)[rng.randrange(60) :][: rng.randint(80, 400)]
            for _ in range(3)
        )
        texts.append(rng.choice([rng.choice(texts), generate_text(rng, 2).join(parts)]))
    texts += ["a" * 100, "a" * 101, "b" * 40_000, "xyz" * 34, "0123456789" * 11 + "!"]
    return list(zip(rng.sample(range(-1, 1000), len(texts)), texts))


def test_matches_reference_on_duplicate_passages_periodic_text_and_edge_cases(
    either_spark,
):
    rows = generate_overlapping_documents(random.Random(7))
    longest_text = max((row[1] or "" for row in edge_case_rows()), key=len)
    assert_matches_reference(
        either_spark,
        [*rows, *edge_case_rows(), (None, rows[0][1]), (2000, longest_text)],
    )


@pytest.mark.parametrize("window", [7, 100])
def test_repeated_shard_splitting_does_not_change_result(spark, window):
    assert_matches_reference(
        spark,
        generate_overlapping_documents(random.Random(8))[:60],
        window,
        shard_bytes=1500,
    )


def test_match_requires_full_window_within_one_document(spark):
    text = generate_text(random.Random(9), 100)
    rows = [
        (1, text[:150]),
        (2, text[150:300]),
        (3, f"<{text[:99]}>"),
        (4, f"[{text[:100]}]"),
    ]
    result = remove_repeats(documents(spark, [*rows, (5, text[90:210])])).orderBy(
        "doc_id"
    )
    assert [row.spans for row in result.collect()] == [[], [], [], [(1, 101)], []]


def test_dedup_preserves_utf8_boundaries_and_columns(spark):
    text = generate_text(random.Random(10), 40)
    # In UTF-8, é and è begin with the same byte.
    rows = [
        (1, f"{text}é one"),
        (2, f"{text}è two"),
        (3, f"{text}\n"),
        (4, None),
        (5, " "),
    ]
    deduplicated_df = drop_repeated_passages(documents(spark, rows))
    expected_df = documents(spark, [rows[0], (2, " two"), *rows[3:]])
    assert deduplicated_df.columns == expected_df.columns
    assert_same_rows(deduplicated_df.collect(), expected_df.collect())


def test_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
