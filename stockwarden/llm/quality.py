"""Train a quality classifier from few labels by co-training two views (Blum and Mitchell, 1998).

One logistic model uses a document's content: hashed n-grams of its lowercased words. The other uses
only metadata: source, language, size and layout. In each round, both score all unlabelled documents
and each model's most confident predictions become pseudo-labels for the other. Finally, both are
calibrated on held-out labels and blended according to their reliability.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwarden.llm.arrays import (
    is_run_start,
    offsets_to_item_indices,
    pack_binary,
    to_struct_array,
    segment_sums,
    unpack_binary,
)
from stockwarden.llm.ngrams import ngram_counts
from stockwarden.llm.texts import (
    ALPHANUMERIC,
    NOT_SPACE,
    apply_in_chunks,
    split_words,
    text_bytes,
)
from stockwarden.sources.scratch import materialize

VIEWS = ("content", "metadata")

_SCORE_COLUMNS = ("content_score", "metadata_score", "score")
_CONTENT_BITS = 9
_CATEGORY_SLOTS = 64
_BATCH_ROWS = 1024
# One in this many labels is held out from training to calibrate the views.
_CALIBRATION_SHARE = 4
_NOT_LINE_BREAK = bytes(byte != ord("\n") for byte in range(256))
# Byte classes whose proportions are used as layout features. All other bytes form one extra class.
_BYTE_CLASSES = (
    bytes(range(ord("a"), ord("z") + 1)),
    bytes(range(ord("A"), ord("Z") + 1)),
    bytes(range(128, 256)),
    b"0123456789",
    b" \t",
    b"\n",
    b".,;:?'\"()-",
)


class LogisticModel(NamedTuple):
    """A linear model of the log odds that a document is high quality."""

    weights: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds for each row of ``features``."""
        return np.vecdot(features, self.weights).astype(np.float64) + self.bias


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    metadata: Sequence[str] = ("source", "lang"),
    rounds: int = 3,
    max_labels: int = 20_000,
    handed_per_round: int = 1_000,
    min_confidence: float = 0.9,
) -> DataFrame:
    """Return ``doc_id, labelled, content_score, metadata_score, score`` per ``doc_id, text`` row.

    Scores are calibrated probabilities that the 0/1 column ``label`` in ``labels`` is 1. The models
    are fitted on at most ``max_labels`` labelled documents, sampled by hash and flagged as
    ``labelled``. In each round, each view pseudo-labels up to ``handed_per_round`` more documents
    for the other, stratified by class and subject to ``min_confidence``.

    Null text is treated as empty, and null metadata as its own category. Long texts are not
    truncated. Every row is scored regardless of its ID; duplicate rows get the same score and count
    once in training. Null and conflicting labels are ignored. With no labels, all scores are 0.5.
    Confidence ties are broken by hash. Other columns are ignored.
    """
    slots = [
        F.pmod(F.xxhash64(F.lit(name), name), F.lit(_CATEGORY_SLOTS))
        for name in metadata
    ]
    input_cols = [text_bytes(), F.array(*slots).cast("array<long>")]
    views_col = apply_in_chunks(
        _build_feature_views,
        "content binary, metadata binary",
        input_cols,
        max_rows=_BATCH_ROWS,
    )
    row_hash = F.xxhash64("doc_id", "text", *metadata).alias("draw")
    features_df = documents.select("doc_id", row_hash, views_col.alias("views"))
    features_df = materialize(features_df.select("doc_id", "draw", "views.*"))

    binary_label = (F.col(label).cast("double") > 0).cast("int")
    doc_labels_df = labels.groupBy("doc_id").agg(
        F.min(binary_label).alias("label"), F.max(binary_label).alias("most")
    )
    doc_labels_df = doc_labels_df.filter("label = most").select("doc_id", "label")
    labelled_ids_df = (
        features_df.select("doc_id", "draw").distinct().join(doc_labels_df, "doc_id")
    )
    sampled_labels_df = materialize(
        labelled_ids_df.orderBy("draw").limit(max_labels).select("draw", "label")
    )
    # Safe to broadcast: the sample has at most max_labels rows.
    features_df = features_df.join(F.broadcast(sampled_labels_df), "draw", "left")
    labelled = (
        features_df.filter("label IS NOT NULL").distinct().toArrow().sort_by("draw")
    )

    if len(labelled):
        unlabelled_df = features_df.filter("label IS NULL")
        scores = _co_train(
            labelled, unlabelled_df, rounds, handed_per_round, min_confidence
        )
    else:
        scores = F.struct(*(F.lit(0.5).alias(name) for name in _SCORE_COLUMNS))
    scored_df = features_df.select(
        "doc_id", F.isnotnull("label").alias("labelled"), scores.alias("scores")
    )
    return scored_df.select("doc_id", "labelled", "scores.*")


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> LogisticModel:
    """Fit an L2-regularised logistic regression on standardised features using Newton's method.

    Platt's label smoothing keeps the odds finite when the classes are separable.
    """
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    means = features.mean(axis=0)
    design = np.ones((len(labels), len(means) + 1), features.dtype)
    centred = np.subtract(features, means, out=design[:, :-1])
    scale = np.sqrt(np.einsum("ij,ij->j", centred, centred) / len(labels)) + 1e-3
    centred /= scale
    ridge = np.append(np.full(len(means), penalty), 1e-6)

    def compute_loss(weights: np.ndarray) -> float:
        logits = design @ weights.astype(design.dtype)
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + ridge @ weights**2 / 2

    weights = np.zeros(len(ridge))
    for _ in range(25):
        probs = _sigmoid(design @ weights.astype(design.dtype))
        hessian = np.diag(ridge)
        for rows in np.array_split(
            np.arange(len(labels)), 1 + len(labels) // _BATCH_ROWS
        ):
            weighted = design[rows] * np.sqrt(probs[rows] * (1 - probs[rows]))[:, None]
            hessian += weighted.T @ weighted
        gradient = (probs - targets).astype(design.dtype) @ design + ridge * weights
        step = np.linalg.solve(hessian, gradient)
        if step @ gradient < 1e-4 * len(labels):
            break
        weights = min(
            (weights - step / 2**halvings for halvings in range(4)), key=compute_loss
        )
    coefficients = weights[:-1] / scale
    return LogisticModel(
        coefficients.astype(np.float32), float(weights[-1] - coefficients @ means)
    )


def _co_train(
    labelled: pa.Table,
    unlabelled_df: DataFrame,
    rounds: int,
    handed_per_round: int,
    min_confidence: float,
) -> Column:
    """Co-train and calibrate both views, and return a struct column of scores."""
    is_held_out = (
        np.arange(len(labelled)) % _CALIBRATION_SHARE == _CALIBRATION_SHARE - 1
    )
    train_set = labelled.filter(~is_held_out)
    calibration_set = labelled.filter(is_held_out) if is_held_out.any() else labelled
    positive_rate = float(train_set["label"].to_numpy().mean())

    models = {view: _fit_view(view, train_set) for view in VIEWS}
    for round_number in range(1, rounds + 1):
        pseudo_labels = _select_pseudo_labels(
            unlabelled_df,
            models,
            round_number * handed_per_round,
            positive_rate,
            min_confidence,
        )
        for view, teacher in zip(VIEWS, reversed(VIEWS)):
            teacher_examples = pseudo_labels.filter(
                pseudo_labels["teacher"].to_numpy() == teacher
            )
            models[view] = _fit_view(view, train_set, teacher_examples)

    labels = calibration_set["label"].to_numpy()
    for view, model in models.items():
        platt = fit_logistic(
            model.log_odds(_to_feature_matrix(calibration_set[view]))[:, None],
            labels,
            0.1,
        )
        models[view] = LogisticModel(
            model.weights * platt.weights, platt.log_odds([model.bias]).item()
        )
    view_logits = np.column_stack(
        [
            models[view].log_odds(_to_feature_matrix(calibration_set[view]))
            for view in VIEWS
        ]
    )
    blend_model = fit_logistic(view_logits, labels, 0.1)

    def score_batch(*columns: pa.Array) -> pa.Array:
        logits = [
            models[view].log_odds(_to_feature_matrix(column))
            for view, column in zip(VIEWS, columns)
        ]
        logits.append(blend_model.log_odds(np.column_stack(logits)))
        return to_struct_array(**dict(zip(_SCORE_COLUMNS, map(_sigmoid, logits))))

    schema = ", ".join(f"{name} double" for name in _SCORE_COLUMNS)
    return apply_in_chunks(score_batch, schema, [F.col(view) for view in VIEWS])


def _fit_view(view: str, *tables: pa.Table) -> LogisticModel:
    non_empty_tables = [table for table in tables if len(table)]
    features = np.concatenate(
        [_to_feature_matrix(table[view]) for table in non_empty_tables]
    )
    labels = np.concatenate([table["label"].to_numpy() for table in non_empty_tables])
    return fit_logistic(features, labels, penalty=features.shape[1] / 50)


def _select_pseudo_labels(
    unlabelled_df: DataFrame,
    models: dict[str, LogisticModel],
    most: int,
    positive_rate: float,
    min_confidence: float,
) -> pa.Table:
    """Return up to ``most`` documents per ``teacher`` view, with the ``label`` it predicts."""

    def predict_logits(features: pa.Array, model: LogisticModel) -> pa.Array:
        return pa.array(model.log_odds(_to_feature_matrix(features)))

    logit_cols = (
        apply_in_chunks(partial(predict_logits, model=models[v]), "double", [F.col(v)])
        for v in VIEWS
    )
    logits_df = materialize(
        unlabelled_df.select("draw", *logit_cols).toDF("draw", *VIEWS)
    )
    min_margin = np.log(min_confidence / (1 - min_confidence))
    selections = []
    for view in VIEWS:
        # Deduplicate by logit: duplicates score the same and would otherwise fill the whole quota.
        deduplicated_df = logits_df.groupBy(view).agg(F.min("draw").alias("draw"))
        for label, class_prior in enumerate([1 - positive_rate, positive_rate]):
            margin = F.col(view) * (2 * label - 1)
            top_df = (
                deduplicated_df.filter(margin >= min_margin)
                .orderBy(-margin)
                .limit(round(most * class_prior))
            )
            selections.append(top_df.select("draw", F.lit(view), F.lit(label)))
    selected_df = reduce(DataFrame.union, selections).toDF("draw", "teacher", "label")
    pseudo_labelled_df = unlabelled_df.drop("label").join(
        F.broadcast(selected_df), "draw"
    )
    return pseudo_labelled_df.distinct().toArrow().sort_by("draw")


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _to_feature_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        unpack_binary(column, np.float16)[0].astype(np.float32).reshape(len(column), -1)
    )


def _build_feature_views(texts: pa.Array, slots: pa.Array) -> pa.Array:
    categories = np.zeros((len(texts), _CATEGORY_SLOTS))
    categories[
        offsets_to_item_indices(slots.offsets.to_numpy()), slots.flatten().to_numpy()
    ] = 1
    matrices = _extract_content_features(texts), np.column_stack(
        [categories, _extract_layout_features(texts)]
    )
    row_offsets = (np.arange(len(texts) + 1) * matrix.shape[1] for matrix in matrices)
    columns = (
        pack_binary(m.astype(np.float16).ravel(), offsets)
        for m, offsets in zip(matrices, row_offsets)
    )
    return to_struct_array(**dict(zip(VIEWS, columns)))


def _extract_content_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of the relative hashed trigram frequencies of lowercased words."""
    words = split_words(texts, NOT_SPACE)
    joined_words = np.insert(words.letters, words.edges[1:], ord(" "))
    counts = ngram_counts(
        joined_words, words.edges[words.offsets] + words.offsets, [3], _CONTENT_BITS
    )
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _extract_layout_features(texts: pa.Array) -> np.ndarray:
    """Extract text size, byte class proportions, and word and line counts and duplicate rates."""
    data, offsets = unpack_binary(texts, np.uint8)
    sizes = np.diff(offsets)
    byte_to_class = np.zeros(256, np.int64)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES, 1):
        byte_to_class[list(class_bytes)] = class_id
    n_classes = len(_BYTE_CLASSES) + 1
    counts = np.bincount(
        offsets_to_item_indices(offsets) * n_classes + byte_to_class[data],
        minlength=len(texts) * n_classes,
    )
    proportions = counts.reshape(-1, n_classes) / np.maximum(sizes, 1)[:, None]
    features = [np.log1p(sizes), proportions, np.sqrt(proportions)]
    for byte_mask in (ALPHANUMERIC, _NOT_LINE_BREAK):
        tokens = split_words(texts, byte_mask)
        n_tokens = np.diff(tokens.offsets)
        text_indices = offsets_to_item_indices(tokens.offsets).astype(np.uint64)
        sorted_keys = np.sort(text_indices << 48 | tokens.hashes() >> 16)
        n_duplicates = segment_sums(~is_run_start(sorted_keys), tokens.offsets)
        features += [
            np.log1p(n_tokens),
            1 / np.sqrt(1 + n_tokens),
            n_duplicates / np.maximum(n_tokens, 1),
        ]
    return np.column_stack(features)
