"""Tests for the attention model's numerical correctness and its scores on held-out texts."""

from __future__ import annotations

import math
import os
import random
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockwarden.llm import attention
from stockwarden.llm.arrays import lengths_to_offsets
from stockwarden.llm.lm_scoring import DEFAULT_VOCABULARY, SubwordTokenizer, score_texts
from stockwarden.llm.texts import NOT_SPACE, split_words
from tests.llm.corpora import documents, edge_case_rows, spaced_words
from tests.support import assert_same_rows

MODEL_SHAPE = attention.ModelConfig(
    width=4, context=6, overlap=2, classes=5, embeddings=7
)


@pytest.fixture
def weights():
    rng = np.random.default_rng(1)
    initial_weights = attention.init_weights(MODEL_SHAPE, np.ones(5), seed=0)
    return {
        name: values + rng.normal(0, 0.3, values.shape)
        for name, values in initial_weights.items()
    }


def test_gradients_match_finite_differences(weights):
    rng = np.random.default_rng(2)
    inputs, targets, mask = (rng.integers(0, n, (6, 3)) for n in (7, 5, 2))

    def compute_loss():
        return -attention.log_likelihoods(weights, inputs, targets)[mask > 0].mean()

    base_loss = compute_loss()
    gradients = attention.compute_gradients(weights, inputs, targets, mask > 0)
    for name, values in weights.items():
        for idx in np.ndindex(values.shape):
            values[idx] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[name][idx], abs=1e-5
            )
            values[idx] -= 1e-7


def test_predictions_are_normalized_and_causal(weights):
    def predict_probs(inputs):
        batch = np.tile(inputs, (5, 1))
        targets = np.arange(5).repeat(6).reshape(5, 6)
        return np.exp(attention.log_likelihoods(weights, batch.T, targets.T)).T

    probs = predict_probs([1, 2, 3, 4, 5, 6])
    perturbed_probs = predict_probs([1, 2, 3, 0, 5, 6])
    assert probs.sum(axis=0) == pytest.approx(1)
    assert (
        np.isclose(probs, perturbed_probs).all(axis=0).tolist()
        == [True] * 3 + [False] * 3
    )


def test_each_token_is_scored_once_by_first_containing_window(weights):
    offsets = lengths_to_offsets(np.arange(1, 20))
    rng = np.random.default_rng(3)
    inputs, targets = (rng.integers(0, n, offsets[-1]) for n in (7, 5))
    expected = []
    for start, end in pairwise(offsets):
        for pos in range(start, end):
            window = slice(
                next(n for n in range(start, end, 4) if pos < n + 6), pos + 1
            )
            window_scores = attention.log_likelihoods(
                weights, inputs[window, None], targets[window, None]
            )
            expected.append(window_scores[-1, 0])
    scores = attention.score_tokens(weights, inputs, targets, offsets, overlap=2)
    assert scores.tolist() == pytest.approx(expected)


def test_subword_tokenization_round_trips():
    tokenizer = SubwordTokenizer(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    texts = [row[1] for row in edge_case_rows()] + ["<|endoftext|> " + "x" * 100_000]
    words = split_words(pa.array(texts), NOT_SPACE)
    token_ids, offsets = tokenizer.spell(
        words.strings().dictionary_encode(), words.offsets
    )
    pieces = {rank: piece for piece, rank in tokenizer.ranks.items()} | {
        tokenizer.end_mark: b"$"
    }
    for text, doc_token_ids in zip(texts, np.split(token_ids, offsets[1:])):
        decoded = b"".join(map(pieces.get, doc_token_ids.tolist())).decode()
        assert decoded == "".join(f" {word}" for word in spaced_words(text)) + "$"


@pytest.mark.parametrize("shard_tokens", [1 << 22, 1500])
def test_held_out_text_scores_higher_than_shuffled_text(spark, shard_tokens):
    rng = random.Random(17)

    def make_text():
        slots = [
            ("the", "a"),
            ("cat", "dog", "bird"),
            ("sees", "hears"),
            ("you", "me", "us"),
        ]
        return " ".join(rng.choice(slot) for slot in slots * 10)

    held_out_text = make_text()
    rows = [(-1, held_out_text), (-2, " ".join(rng.sample(held_out_text.split(), 40)))]
    input_df = documents(spark, rows + [(doc_id, make_text()) for doc_id in range(100)])
    result = score_texts(input_df, F.col("doc_id") >= 0, shard_tokens=shard_tokens)
    shuffled, ordered = result.filter("NOT training").orderBy("doc_id").collect()
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.score > shuffled.score + 10


def test_distinguishes_rare_subwords_among_many_frequent_ones(spark):
    tokenizer = SubwordTokenizer(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    pieces = (piece[1:] for piece in tokenizer.ranks if piece[:1] == b" ")
    words = [piece.decode() for piece in pieces if piece.isalpha() and piece.islower()]
    rng = random.Random(23)
    common = words[:1100]
    rare = words[1100:1104]
    # Synthetic corpus: 1,100 subwords occur 120 times each, and four others 100 times each.
    texts = [rng.sample(common, len(common)) for _ in range(120)] + [rare * 5] * 20
    rows = [(-1, rare * 5), (-2, (rare[:1] + rare[:0:-1]) * 5)]
    input_df = documents(
        spark, [(n, " ".join(tokens)) for n, tokens in [*rows, *enumerate(texts)]]
    )
    result = score_texts(input_df, F.col("doc_id") >= 0)
    reversed_row, ordered_row = (
        result.filter("NOT training").orderBy("doc_id").collect()
    )
    assert ordered_row.score > reversed_row.score + 5


def test_unigram_counts_and_scores_on_edge_cases(spark):
    rows = edge_case_rows()
    tokenized_docs = [[*spaced_words(row[1]), None] for row in rows]
    train_mask = [row[0] is not None and row[0] != -4 for row in rows]
    counts = Counter(
        token
        for tokens, is_train in zip(tokenized_docs, train_mask)
        if is_train
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (
            row[0],
            is_train,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        + (sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens),)
        for row, is_train, tokens in zip(rows, train_mask, tokenized_docs)
    ]
    result = score_texts(documents(spark, rows), F.col("doc_id") != -4).collect()
    assert_same_rows([row[:6] for row in result], expected)
    assert all(-math.inf < row.score < 0 for row in result)


def test_subword_distribution_is_uniform_without_training_data(spark):
    assert score_texts(documents(spark, []), F.lit(True)).collect() == []
    (row,) = score_texts(documents(spark, [(1, "the cat")]), F.lit(False)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.n_subwords) == (3, 0, 0, 3)
    assert (row.base_score, row.score) == pytest.approx(
        (0, -3 * math.log10(50_257)), abs=1e-4
    )
