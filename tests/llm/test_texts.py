"""Tests for tokenization, corpus totals, suffix arrays and components against naive references."""

from __future__ import annotations

import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockwarden.llm import tallies
from stockwarden.llm.arrays import to_list_array, unpack_binary
from stockwarden.llm.components import connected_components
from stockwarden.llm.ngrams import ngram_counts
from stockwarden.llm.run_index import build_index, matching_statistics
from stockwarden.llm.suffix_array import suffix_array, concat_with_separators
from stockwarden.llm.tallies import Occurrences, with_corpus_totals
from stockwarden.llm.texts import (
    ALPHANUMERIC,
    NOT_SPACE,
    iter_chunks,
    split_words,
    text_bytes,
)
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    plain_words,
    generate_text,
    spaced_words,
)
from tests.support import create_df

deterministic_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
TEXTS = st.lists(st.none() | st.text("aAb \n\x00-É🙂", max_size=30), max_size=6)
REPETITIVE_TEXTS = st.lists(st.text("ab", max_size=150), max_size=4)


def build_shard(texts):
    return concat_with_separators(
        *unpack_binary(pa.array(texts, pa.string()), np.uint8)
    )[0]


@pytest.mark.parametrize(
    "kind, plain",
    [(NOT_SPACE, spaced_words), (ALPHANUMERIC, plain_words)],
    ids=["spaced", "plain"],
)
@deterministic_settings
@given(texts=TEXTS)
def test_words_and_hashes_match_regex_reference(kind, plain, texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], kind)
    expected = [word.encode() for text in texts for word in plain(text)]
    assert words.strings().to_pylist() == expected
    assert np.diff(words.offsets).tolist() == [len(plain(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(expected)) == len(set(hashes)) == len(set(zip(expected, hashes)))


def test_chunks_cover_all_rows_and_isolate_oversized_text():
    texts = pa.array(["ab", None, "c", "long text", "", "d", "e"])
    assert list(iter_chunks(texts, 3, max_rows=3)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 7),
    ]


@deterministic_settings
@given(texts=st.lists(st.text("abc", max_size=8), min_size=1, max_size=5))
def test_ngrams_do_not_cross_document_boundaries(texts):
    def count_ngrams(batch):
        return ngram_counts(*unpack_binary(pa.array(batch), np.uint8), (2, 4), 8)

    assert np.array_equal(
        count_ngrams(texts), np.concatenate([count_ngrams([text]) for text in texts])
    )
    expected = [max(len(text) - 1, 0) + max(len(text) - 3, 0) for text in texts]
    assert count_ngrams(texts).sum(axis=1).tolist() == expected


@deterministic_settings
@given(texts=REPETITIVE_TEXTS)
def test_suffixes_are_sorted(texts):
    symbols = build_shard(texts).tolist()
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(build_shard(texts)).tolist() == expected


@deterministic_settings
@given(texts=REPETITIVE_TEXTS, most=st.integers(1, 12))
def test_matching_statistics_returns_preceding_suffix_and_capped_lcp(texts, most):
    shard = build_shard(texts)
    pointers, lengths = matching_statistics(build_index(shard), shard, most)
    joined = "".join(f"{text}|" for text in texts)
    suffixes = suffix_array(shard)
    for prev_start, start in zip(suffixes, suffixes[1:]):
        prefix = commonprefix([joined[prev_start:], joined[start:]]).split("|")[0]
        assert (pointers[start], lengths[start]) == (prev_start, min(len(prefix), most))


def test_duplicate_texts_add_at_most_two_index_runs():
    text = generate_text(random.Random(1), 200)
    base_runs, duplicated_runs = (
        len(build_index(build_shard([text] * copies)).heads) for copies in (1, 100)
    )
    assert duplicated_runs <= base_runs + 2


@pytest.mark.parametrize("fan_out", [2, 3, 100])
def test_every_block_receives_corpus_wide_counts(spark, monkeypatch, fan_out):
    monkeypatch.setattr(tallies, "BLOCK_BYTES", 50_000)
    monkeypatch.setattr(tallies, "MAX_FAN_OUT", fan_out)

    def extract_occurrences(block):
        words = split_words(block["text"], NOT_SPACE)
        return Occurrences(words.hashes(), words.offsets)

    def attach_counts(block, occurrences, totals):
        return pa.table(
            {
                "text": block["text"],
                "counts": to_list_array(totals.counts, occurrences.offsets),
            }
        )

    texts_df = documents(spark, edge_case_rows()).select(text_bytes().alias("text"))
    result = with_corpus_totals(
        texts_df, extract_occurrences, attach_counts, "text binary, counts array<long>"
    ).collect()
    counts = Counter(word for row in edge_case_rows() for word in spaced_words(row[1]))
    assert len(result) == len(edge_case_rows())
    assert all(
        actual == [counts[w] for w in spaced_words(text.decode())]
        for text, actual in result
    )


def test_connected_components_on_long_chains_stars_and_loops(spark):
    rng = random.Random(2)
    chain = rng.sample(range(100, 160), 60)
    star = [(99, leaf) for leaf in range(10, 50)]
    edges = [*zip(chain, chain[1:]), *star, (1, 2), (2, 1), (5, 5)]
    edges_df = create_df(
        spark, {"a": "bigint", "b": "bigint"}, [{"a": a, "b": b} for a, b in edges]
    )
    members = {1: [2], 10: [*range(11, 50), 99], 100: range(101, 160)}
    expected = [(node, root) for root, nodes in members.items() for node in nodes]
    assert sorted(connected_components(edges_df).collect()) == expected
