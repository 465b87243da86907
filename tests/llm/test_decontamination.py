"""Test the suffix array search against a brute-force reference implementation."""

from __future__ import annotations

import random
from difflib import SequenceMatcher

import pytest

from stockwarden.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    find_longest_matches,
)
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    plain_words,
    generate_text,
    table,
)
from tests.support import assert_same_rows


def create_benchmark_df(spark, items):
    return table(spark, {"item_id": "bigint", "text": "string"}, items)


def reference_decontamination(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = plain_words(text)
        ngram_size = min(len(words), 10)
        for start in range(len(words) - ngram_size + 1 if words else 0):
            item_ids = ngram_index.setdefault(
                tuple(words[start : start + ngram_size]), set()
            )
            item_ids.add("" if item_id is None else str(item_id))
    for row in rows:
        words = plain_words(row[1])
        matched_positions = set()
        item_ids = set()
        for ngram_size in set(map(len, ngram_index)):
            for start in range(len(words) - ngram_size + 1):
                if matched_ids := ngram_index.get(
                    tuple(words[start : start + ngram_size])
                ):
                    matched_positions.update(range(start, start + ngram_size))
                    item_ids |= matched_ids
        yield row[0], len(words), len(matched_positions), sorted(item_ids)


@pytest.fixture(scope="module")
def leaky():
    rng = random.Random(11)
    texts = [generate_text(rng, rng.randint(8, 30), "fr") for _ in range(12)]
    items = [*enumerate(texts), (100, texts[2]), (3, texts[3]), (None, "one")]
    items += [(20, None), (21, "?"), (22, "la " * 14), (23, "Short, item!")]
    rows = []
    for doc_id in range(150):
        words = rng.choice(texts).split()[rng.randrange(4) :][: rng.randint(7, 25)]
        leaked_text = rng.choice([" ", ",\n", " - "]).join(words)
        prefix, suffix = (generate_text(rng, rng.randrange(3)) for _ in range(2))
        rows.append((doc_id, f"{prefix} {leaked_text} {suffix}"))
    rows += [
        (200, "LA " * 30),
        (201, "la " * 9),
        (202, "short"),
        (203, "item SHORT item"),
    ]
    return rows + edge_case_rows(), items


@pytest.mark.parametrize("page_bytes", [1 << 20, 800])
def test_contamination_matches_reference_across_page_sizes(spark, leaky, page_bytes):
    rows, items = leaky
    contamination_df = find_contamination(
        documents(spark, rows), create_benchmark_df(spark, items), 10, page_bytes
    )
    assert_same_rows(
        contamination_df.drop("spans").collect(), reference_decontamination(rows, items)
    )


def test_drops_only_contaminated_documents(spark, leaky):
    rows, items = leaky
    clean_df = drop_contaminated(
        documents(spark, rows), create_benchmark_df(spark, items)
    )
    expected = [
        row
        for row, contamination in zip(rows, reference_decontamination(rows, items))
        if not contamination[2]
    ]
    assert clean_df.columns == documents(spark, []).columns
    assert_same_rows(clean_df.collect(), documents(spark, expected).collect())


def test_longest_matches_have_correct_lengths_and_offsets(spark, leaky):
    rows = leaky[0][:150]
    items = leaky[1][:12] + [(50, "nothing shared")]
    words_by_doc = {doc_id: plain_words(text) for doc_id, text in rows}
    matches = find_longest_matches(
        documents(spark, rows), create_benchmark_df(spark, items)
    ).collect()
    assert sorted(int(match.item_id) for match in matches) == list(range(12))
    for match in matches:
        item_words = plain_words(items[int(match.item_id)][1])
        candidates = (
            SequenceMatcher(a=item_words, b=doc_words).find_longest_match()
            for doc_words in words_by_doc.values()
        )
        assert match.words == max(candidate.size for candidate in candidates)
        matched_words = words_by_doc[match.doc_id][match.doc_word :][: match.words]
        assert item_words[match.item_word :][: match.words] == matched_words


def test_handles_empty_corpus_or_benchmark(spark, leaky):
    assert (
        find_contamination(
            documents(spark, []), create_benchmark_df(spark, leaky[1])
        ).collect()
        == []
    )
    contamination_df = find_contamination(
        documents(spark, [(1, "two words")]), create_benchmark_df(spark, [])
    )
    assert contamination_df.collect() == [(1, 2, 0, [], [])]
