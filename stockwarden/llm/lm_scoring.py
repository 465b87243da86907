"""Score texts with a causal self-attention language model trained on the corpus.

Texts are split on ASCII whitespace, with A-Z lowercased, and end with an end-of-sequence (EOS)
token. Words are tokenized with a given byte-level BPE vocabulary. The softmax is class-factored
(Goodman, 2001): the network in ``attention`` predicts a subword's class from the preceding
subwords, and corpus counts give its in-class probability. Classes group subwords by left context.

Training covers every training token, and each subword seen in training has its own embedding.
Corpus shards are trained in parallel, in rounds of 1, 4, 16, ... shards, and each weight is
averaged over the shards that updated it.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cached_property, partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwarden.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    segment_sums,
    unpack_binary,
)
from stockwarden.llm.attention import (
    ModelConfig,
    Weights,
    flatten,
    init_weights,
    score_tokens,
    unflatten,
    train,
)
from stockwarden.llm.storage import materialize_and_clean_shuffles
from stockwarden.llm.tallies import Occurrences, CorpusTotals, with_corpus_totals
from stockwarden.llm.texts import (
    NOT_SPACE,
    Words,
    iter_chunks,
    apply_in_chunks,
    split_words,
    text_bytes,
)

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Additive smoothing, so that tokens unseen in training get a nonzero probability.
SMOOTHING = 0.5

# Matches a word and its leading space. Long words are chunked to keep BPE merging linear-time.
_PRETOKENIZE_PATTERN = r" ?[^ ]{1,64}"
# Number of hash buckets for the preceding subword when counting contexts.
_CONTEXTS = 61
_LEARNING_RATE = 0.03
# Weights are averaged as integer multiples of this step, so their sum is order-independent.
_QUANTISATION_STEP = 2.0**-24


class _TokenMapping(NamedTuple):
    """Maps each subword ID, with EOS last, to the network's inputs and outputs."""

    rows: np.ndarray  # embedding row of each subword
    classes: np.ndarray  # output class of each subword
    log_shares: np.ndarray  # log probability of each subword within its class
    class_counts: np.ndarray

    def examples(self, token_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input and target at each position. Each text's first input is EOS."""
        return self.rows.take(np.roll(token_ids, 1)), self.classes.take(token_ids)


class SubwordTokenizer:
    """Encodes words as IDs from a ``.tiktoken`` vocabulary, with one extra ID for EOS."""

    def __init__(self, path: str | Path) -> None:
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        self.ranks = {base64.b64decode(subword): int(rank) for subword, rank in lines}
        self.end_mark = len(self.ranks)
        if (
            sorted(self.ranks.values()) != list(range(self.end_mark))
            or self.end_mark >= 1 << 16
        ):
            raise ValueError(
                "the vocabulary must number fewer than 65,536 subwords from 0"
            )
        self._opens_word = np.zeros(self.end_mark, bool)
        self._opens_word[
            [rank for subword, rank in self.ranks.items() if subword[:1] == b" "]
        ] = True

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    def spell(
        self, words: pa.DictionaryArray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize a ragged array of words into IDs and offsets, appending EOS to each text."""
        word_bytes, byte_offsets = unpack_binary(words.dictionary, np.uint8)
        joined_words = (
            np.insert(word_bytes, byte_offsets[:-1], ord(" "))
            .tobytes()
            .decode(errors="replace")
        )
        encoded = self._encoding.encode_to_numpy(
            joined_words, disallowed_special=()
        ).astype(np.uint16)

        word_offsets = np.append(
            np.flatnonzero(self._opens_word[encoded]), len(encoded)
        )
        word_ids = words.indices.to_numpy()
        lengths = np.diff(word_offsets)[word_ids]
        token_ids = encoded[concat_ranges(word_offsets[word_ids], lengths)]
        offsets = lengths_to_offsets(lengths)[offsets]
        return np.insert(token_ids, offsets[1:], self.end_mark), offsets + np.arange(
            len(offsets)
        )


def score_texts(
    documents: DataFrame,
    training: Column,
    vocabulary_path: str | None = None,
    config: ModelConfig = ModelConfig(),
    shard_tokens: int = 1 << 22,
    seed: int = 0,
) -> DataFrame:
    """Train on the ``doc_id, text`` rows where ``training`` is true, then score all rows.

    ``score`` is the model's log10 probability of a text's ``n_subwords`` subwords, including EOS.
    ``base_score`` is the same measure under a smoothed word-level unigram baseline: ``n_tokens``
    counts a text's words plus EOS, ``n_known`` counts those seen in training, and ``train_tokens``
    is the total for the training set. Words are counted by their 64-bit hashes.

    ``vocabulary_path`` points to a ``.tiktoken`` file and defaults to one in ``TOKENIZER_DIR``.

    A null or empty text consists of EOS only. Long texts are not truncated. Rows are scored and
    counted in training regardless of their IDs or any duplicates. A null condition is treated as
    false. With no training rows, all subwords are equally likely. Other columns are ignored.
    """
    if not 0 <= config.overlap < config.context:
        raise ValueError("windows must overlap by less than their length")
    tokenizer = SubwordTokenizer(
        vocabulary_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    texts_df = documents.select(
        F.col("doc_id").cast("long"),
        F.coalesce(training, F.lit(False)).alias("training"),
        text_bytes().alias("text"),
    )
    schema = (
        "doc_id long, training boolean, n_tokens long, known_words long, log_counts double,"
        " new_words double, n_subwords long, ids binary"
    )
    encoded_df = materialize_and_clean_shuffles(
        with_corpus_totals(
            texts_df, _count_training_words, partial(_encode, speller=tokenizer), schema
        )
    )
    train_df = encoded_df.filter("training")
    sum_cols = (
        F.zeroifnull(F.sum(name)) for name in ("n_tokens", "new_words", "n_subwords")
    )
    n_texts, n_tokens, n_distinct_words, n_subwords = train_df.agg(
        F.count("*"), *sum_cols
    ).first()

    mapping = _fit_token_mapping(train_df, tokenizer.end_mark + 1, config)
    config = config._replace(embeddings=int(mapping.rows.max()) + 1)
    weights = init_weights(config, mapping.class_counts, seed)
    weights = _fit_network(
        train_df, mapping, weights, -(-n_subwords // shard_tokens), seed
    )

    def score_batch(column: pa.Array) -> pa.Array:
        token_ids, offsets = unpack_binary(column, np.uint16)
        class_log_probs = score_tokens(
            weights, *mapping.examples(token_ids), offsets, config.overlap
        )
        return pa.array(
            segment_sums(
                class_log_probs + mapping.log_shares.take(token_ids),
                offsets,
                np.float64,
            )
            / np.log(10)
        )

    denominator = n_tokens + SMOOTHING * (round(n_distinct_words) + (n_texts > 0) + 1)
    log_numerator = F.col("log_counts") + F.log10(F.lit(n_texts + SMOOTHING))
    return encoded_df.select(
        "doc_id",
        "training",
        "n_tokens",
        (F.col("known_words") + int(n_texts > 0)).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (log_numerator - F.col("n_tokens") * F.log10(F.lit(denominator))).alias(
            "base_score"
        ),
        apply_in_chunks(score_batch, "double", [F.col("ids")], max_bytes=2 << 20).alias(
            "score"
        ),
        "n_subwords",
    )


def _count_training_words(block: pa.Table) -> Occurrences:
    """Count how often each distinct word in a block occurs in the block's training texts."""
    words = split_words(block["text"], NOT_SPACE)
    encoded = words.strings().dictionary_encode()
    distinct_words = Words(
        *unpack_binary(encoded.dictionary, np.uint8),
        lengths_to_offsets([len(encoded.dictionary)]),
    )
    in_training = np.repeat(block["training"].to_numpy(), np.diff(words.offsets))
    counts = np.bincount(
        encoded.indices.to_numpy()[in_training], minlength=distinct_words.offsets[-1]
    )
    return Occurrences(distinct_words.hashes(), words.offsets, counts, details=encoded)


def _encode(
    block: pa.Table, found: Occurrences, totals: CorpusTotals, speller: SubwordTokenizer
) -> pa.Table:
    """Compute the unigram statistics and subword IDs of each text."""

    def sum_per_text(values: np.ndarray, dtype: type) -> np.ndarray:
        return segment_sums(
            values[found.details.indices.to_numpy()], found.offsets, dtype
        )

    token_ids, offsets = speller.spell(found.details, found.offsets)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "training": block["training"],
            "n_tokens": np.diff(found.offsets) + 1,
            "known_words": sum_per_text(totals.counts > 0, np.int64),
            "log_counts": sum_per_text(np.log10(totals.counts + SMOOTHING), np.float64),
            # Each of a word's c training occurrences contributes 1/c to the vocabulary size.
            "new_words": sum_per_text(1 / np.maximum(totals.counts, 1), np.float64),
            "n_subwords": np.diff(offsets),
            "ids": pack_binary(token_ids, offsets),
        }
    )


def _fit_token_mapping(
    train_df: DataFrame, vocab_size: int, config: ModelConfig
) -> _TokenMapping:
    """Build the token mapping from subword-by-context counts over all training texts."""

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size * _CONTEXTS, np.int64)
        for batch in batches:
            for chunk in iter_chunks(batch["ids"]):
                token_ids = unpack_binary(batch["ids"][chunk], np.uint16)[0]
                np.add.at(
                    counts,
                    token_ids.astype(np.int64) * _CONTEXTS
                    + np.roll(token_ids, 1) % _CONTEXTS,
                    1,
                )
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_cells, "count": counts[nonzero_cells]})

    partial_counts_df = train_df.select("ids").mapInArrow(
        count_contexts, "cell long, count long"
    )
    cell_counts = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    context_counts = np.zeros((vocab_size, _CONTEXTS))
    context_counts.ravel()[cell_counts["cell"].to_numpy()] = cell_counts[
        "count"
    ].to_numpy()

    counts = context_counts.sum(axis=1) + SMOOTHING
    frequency_ranks = np.argsort(np.argsort(-counts, kind="stable"))
    classes = frequency_ranks % config.classes
    seen_ids = np.flatnonzero(context_counts.any(axis=1))
    classes[seen_ids] = _cluster(
        context_counts[seen_ids], classes[seen_ids], config.classes
    )
    class_counts = np.maximum(np.bincount(classes, counts, config.classes), SMOOTHING)
    n_embeddings = config.embeddings or len(seen_ids) + 1
    return _TokenMapping(
        rows=np.minimum(frequency_ranks, n_embeddings - 1).astype(np.uint16),
        classes=classes.astype(np.uint16),
        log_shares=np.log(counts / class_counts[classes]).astype(np.float32),
        class_counts=class_counts,
    )


def _cluster(
    counts: np.ndarray, classes: np.ndarray, n_classes: int, n_iterations: int = 20
) -> np.ndarray:
    """Cluster count vectors by repeatedly assigning each to its most likely class (hard EM)."""
    for _ in range(n_iterations):
        profiles = (classes == np.arange(n_classes)[:, None]) @ counts + SMOOTHING
        classes = (
            counts @ np.log(profiles / profiles.sum(axis=1, keepdims=True)).T
        ).argmax(axis=1)
    return classes


def _fit_network(
    train_df: DataFrame,
    mapping: _TokenMapping,
    weights: Weights,
    n_shards: int,
    seed: int,
) -> Weights:
    """Train on each shard once. The first runs alone, as averaging needs a shared warm start."""
    sharded_df = train_df.select(
        "ids", F.xxhash64(F.lit(seed), "doc_id", "ids").alias("draw")
    )
    sharded_df = sharded_df.withColumn("shard", F.pmod("draw", F.lit(n_shards)))
    start_shard, learning_rate = 0, _LEARNING_RATE
    while start_shard < n_shards:
        end_shard = min(4 * start_shard + 1, n_shards)
        round_df = sharded_df.filter(F.col("shard").between(start_shard, end_shard - 1))
        weights = _train_and_average(round_df, mapping, weights, learning_rate, seed)
        start_shard = end_shard
        learning_rate = _LEARNING_RATE / 3
    return weights


def _train_and_average(
    sharded_df: DataFrame,
    mapping: _TokenMapping,
    weights: Weights,
    learning_rate: float,
    seed: int,
) -> Weights:
    def train_shard(shard: pa.Table) -> pa.Table:
        token_ids, offsets = unpack_binary(shard.sort_by("draw")["ids"], np.uint16)
        flat_weights = flatten(
            train(weights, *mapping.examples(token_ids), offsets, learning_rate, seed)
        )
        updated_indices = np.flatnonzero(flat_weights != flatten(weights))
        quantised = np.rint(flat_weights[updated_indices] / _QUANTISATION_STEP).astype(
            np.int64
        )
        return pa.table({"place": updated_indices, "grains": quantised})

    updates_df = sharded_df.groupBy("shard").applyInArrow(
        train_shard, "place long, grains long"
    )
    averaged_df = updates_df.groupBy("place").agg(
        (F.sum("grains") / F.count("*")).alias("mean")
    )
    means = averaged_df.toArrow()
    flat_weights = flatten(weights)
    flat_weights[means["place"].to_numpy()] = (
        means["mean"].to_numpy() * _QUANTISATION_STEP
    )
    return unflatten(weights, flat_weights)
