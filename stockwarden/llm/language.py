"""Nearest-centroid language identification with multiple centroids per language.

Each text is encoded as a normalised TF-IDF vector of hashed byte n-grams of its lowercased words.
Spherical k-means fits a few centroids per language to cover different scripts and styles. A text is
assigned the language of the centroid with the highest cosine similarity, and is rejected if that
score is below a threshold. Short texts score low against every centroid, so thresholds are
calibrated on training texts of similar length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwarden.llm.arrays import (
    lengths_to_offsets,
    to_struct_array,
    segment_sums,
    unpack_binary,
)
from stockwarden.llm.ngrams import ngram_counts
from stockwarden.llm.texts import iter_chunks, apply_in_chunks, row_struct

UNDETERMINED = "und"
# Together with the feature count, this bounds the size of the model sent to each task.
MAX_CENTROIDS = 2048

_ORDERS = (2, 3, 4)
_FEATURE_BITS = 14
_BATCH_ROWS = 16
# Texts are bucketed into length classes by the bit length of their byte count.
_LENGTH_CLASSES = 33
# The first classes cover very short texts (under 128 bytes).
_SHORT_CLASSES = 8
# Minimum distinct texts for a reliable median or centroid; smaller groups could be all outliers.
_MIN_TEXTS = 10
# In a small sample, a cluster only needs this fraction of the texts to get a centroid.
_MIN_SHARE = 0.05
_SPACE = ord(" ")
_LETTERS = bytes(
    byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)
)
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, rejected boolean, length_class int"
)


@dataclass(frozen=True)
class LanguageModel:
    """Model parameters learned by ``fit_languages``."""

    idf: np.ndarray  # IDF weight of each feature
    centroids: np.ndarray  # unit vectors, one per row
    languages: list[str]  # language label of each centroid
    least_cosines: np.ndarray  # minimum accepted score, by centroid and length class


def fit_languages(
    documents: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 500,
    closeness: float = 0.4,
) -> LanguageModel:
    """Fit a model on the ``text, lang`` rows that have a language label and at least one letter.

    Centroids are fitted on at most ``sample_per_language`` distinct texts, sampled by hash.
    Document frequencies use all rows, and rejection thresholds use all distinct texts. A text is
    rejected if its score is below ``closeness`` times the median for its language and length class.
    Very short texts have higher variance, so their threshold is relaxed to three standard
    deviations below that median, but is reduced by at most half. If no rows qualify, the model has
    no known languages.
    """
    labelled = documents.filter(F.col("lang").isNotNull() & _has_letter()).select(
        F.col("lang").cast("string"), _valid_text().alias("text")
    )
    max_languages = MAX_CENTROIDS // centroids_per_language
    distinct_count = F.approx_count_distinct(F.xxhash64("text"))
    text_counts = dict(
        labelled.groupBy("lang").agg(distinct_count).take(max_languages + 1)
    )
    if len(text_counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages; use fewer centroids for each"
        )
    idf = _compute_idf(labelled)
    if not text_counts:
        return LanguageModel(
            idf, np.zeros((1, len(idf))), [UNDETERMINED], _zero_thresholds(1)
        )

    def fit_clusters(sample: pa.Table) -> pa.Table:
        texts = sample.sort_by("place")["text"].combine_chunks()
        chunks = iter_chunks(texts, max_rows=_BATCH_ROWS)
        vectors = np.concatenate(
            [_compute_tfidf(texts[chunk], idf)[0] for chunk in chunks]
        )
        encoded_sums = [
            cluster_sum.tobytes()
            for cluster_sum in _k_means(vectors, centroids_per_language)
        ]
        return pa.table(
            {"lang": sample["lang"][: len(encoded_sums)], "total": encoded_sums}
        )

    sample = _sample_by_language(labelled, text_counts, sample_per_language)
    clusters = (
        sample.groupBy("lang")
        .applyInArrow(fit_clusters, "lang string, total binary")
        .collect()
    )
    languages, cluster_sums = zip(*sorted(clusters))
    cluster_sums = np.stack(
        [np.frombuffer(cluster_sum, np.float32) for cluster_sum in cluster_sums]
    )
    is_valid = _valid_cluster_mask(languages, cluster_sums)
    languages = list(compress(languages, is_valid))
    model = LanguageModel(
        idf,
        _l2_normalise(cluster_sums[is_valid]),
        languages,
        _zero_thresholds(len(languages)),
    )
    return replace(
        model, least_cosines=_fit_rejection_thresholds(model, labelled, closeness)
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, lang_pred, score, rejected`` for each row, based only on its full text.

    ``score`` is the cosine similarity to the nearest centroid; ties go to the first centroid. A
    rejected text keeps that centroid's language as a best guess. Texts that are null, empty or have
    no letters are labelled ``und`` with score 0 and rejected. A model with no known languages
    predicts ``und`` for every row and rejects only those texts. Ids and duplicate rows are passed
    through, and other columns are ignored.
    """
    predictions = documents.select("doc_id", _predict_language(model).alias("verdict"))
    return predictions.select(
        "doc_id", "verdict.lang_pred", "verdict.score", "verdict.rejected"
    )


def drop_unidentified(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the rows that ``identify_languages`` does not reject, preserving all columns."""
    predictions = documents.select(
        row_struct(), _predict_language(model).alias("verdict")
    )
    return predictions.filter(~F.col("verdict.rejected")).select("row.*")


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _valid_text() -> Column:
    return F.make_valid_utf8(F.col("text").cast("string"))


def _zero_thresholds(n_centroids: int) -> np.ndarray:
    return np.zeros((n_centroids, _LENGTH_CLASSES))


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram counts and lengths of texts normalised to lowercase, single-spaced words."""
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(texts), " ", "")
    data, offsets = unpack_binary(padded, np.uint8)
    data = np.frombuffer(data.tobytes().translate(_LETTERS), np.uint8)
    keep_mask = (data != _SPACE) | (np.roll(data, 1) != _SPACE)
    keep_mask[offsets[:-1][np.diff(offsets) > 0]] = True
    lengths = segment_sums(keep_mask, offsets)
    return (
        ngram_counts(
            data[keep_mask], lengths_to_offsets(lengths), _ORDERS, _FEATURE_BITS
        ),
        lengths,
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.vecdot(vectors, vectors))
    return vectors * (1 / np.maximum(norms, 1e-12))[:, None]


def _compute_tfidf(texts: pa.Array, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return L2-normalised TF-IDF vectors (square-root TF) and each text's length class."""
    counts, lengths = _count_ngrams(texts)
    return _l2_normalise(np.sqrt(counts, out=counts) * idf), np.frexp(lengths)[1]


def _compute_idf(labelled: DataFrame) -> np.ndarray:
    n_features = 1 << _FEATURE_BITS

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra slot at the end holds the total document count.
        doc_freqs = np.zeros(n_features + 1, np.int64)
        for batch in batches:
            doc_freqs[n_features] += len(batch)
            for chunk in iter_chunks(batch["text"], max_rows=_BATCH_ROWS):
                has_feature = _count_ngrams(batch["text"][chunk])[0] > 0
                doc_freqs[:n_features] += has_feature.sum(axis=0, dtype=np.uint8)
        nonzero_idx = np.flatnonzero(doc_freqs)
        yield pa.record_batch(
            {"feature": nonzero_idx, "holders": doc_freqs[nonzero_idx]}
        )

    partition_counts = labelled.select("text").mapInArrow(
        count_doc_freqs, "feature long, holders long"
    )
    doc_freqs = np.zeros(n_features + 1)
    for feature, total in partition_counts.groupBy("feature").sum("holders").collect():
        doc_freqs[feature] = total
    return (
        1 + np.log((1 + doc_freqs[n_features]) / (1 + doc_freqs[:n_features]))
    ).astype(np.float32)


def _sample_by_language(
    labelled: DataFrame, text_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Sample the lowest-hash distinct texts per language, prefiltering to reduce the shuffle."""
    fractions = F.map_from_arrays(
        F.lit(list(text_counts)),
        F.lit([2 * sample_size / n for n in text_counts.values()]),
    )
    scaled_hash = F.xxhash64("text") / 2.0**64 + 0.5
    candidates = labelled.filter(scaled_hash <= fractions[F.col("lang")]).distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("text")))
    return candidates.withColumn("place", rank).filter(F.col("place") <= sample_size)


def _k_means(
    vectors: np.ndarray, n_clusters: int, n_iterations: int = 10
) -> np.ndarray:
    """Run spherical k-means and return the vector sum of each cluster, dropping empty clusters.

    Very small clusters are also dropped, as outliers with their own centroid are never rejected.
    """
    cluster_sums = vectors[:n_clusters]
    for _ in range(n_iterations):
        nearest = (vectors @ _l2_normalise(cluster_sums).T).argmax(axis=1)
        cluster_sums = (nearest == np.unique(nearest)[:, None]).astype(
            np.float32
        ) @ vectors
    sizes = np.unique_counts(nearest).counts
    return cluster_sums[
        sizes >= min(_MIN_TEXTS, _MIN_SHARE * len(vectors), sizes.max())
    ]


def _valid_cluster_mask(
    languages: Sequence[str], cluster_sums: np.ndarray
) -> np.ndarray:
    """Flag clusters whose nearest language mean is their own, plus each language's best cluster.

    Mislabelled texts form their own clusters, which would misclassify texts of their true language.
    """
    unique_languages, language_idx = np.unique(languages, return_inverse=True)
    membership = language_idx == np.arange(len(unique_languages))[:, None]
    similarities = (
        _l2_normalise(membership.astype(np.float32) @ cluster_sums)
        @ _l2_normalise(cluster_sums).T
    )
    is_valid = similarities.argmax(axis=0) == language_idx
    is_valid[np.where(membership, similarities, -1).argmax(axis=1)] = True
    return is_valid


def _fit_rejection_thresholds(
    model: LanguageModel, labelled: DataFrame, closeness: float
) -> np.ndarray:
    """Fit thresholds per centroid and length class on distinct texts predicted as its language."""
    predictions = labelled.select(
        F.xxhash64("text").alias("text"), _predict_language(model).alias("verdict")
    )
    # Decimals make sums order-independent and limit the median to 10,001 distinct values.
    score = F.col("score").cast("decimal(5,4)")
    mean, mean_square = (F.avg(term).cast("double") for term in (score, score * score))
    aggregations = (
        F.count("*"),
        F.median(score),
        F.sqrt(F.abs(mean_square - mean * mean)),
    )
    grouped = (
        predictions.select("text", "verdict.*")
        .distinct()
        .groupBy("lang_pred", "length_class")
    )
    stats_by_language = {
        language: np.zeros((len(aggregations), _LENGTH_CLASSES))
        for language in model.languages
    }
    for language, length_class, *stats in grouped.agg(*aggregations).collect():
        stats_by_language[language][:, length_class] = stats
    return np.stack(
        [
            _compute_length_thresholds(*stats_by_language[lang], closeness)
            for lang in model.languages
        ]
    )


def _compute_length_thresholds(
    text_counts: np.ndarray, medians: np.ndarray, stddevs: np.ndarray, closeness: float
) -> np.ndarray:
    """Compute one language's thresholds, interpolating length classes with too few texts."""
    has_enough_texts = text_counts >= np.clip(text_counts.max(), 1, _MIN_TEXTS)
    baseline = np.interp(
        range(_LENGTH_CLASSES),
        [0, *np.flatnonzero(has_enough_texts)],
        [0, *medians[has_enough_texts]],
    )
    short_classes = slice(_SHORT_CLASSES)
    long_classes = slice(_SHORT_CLASSES, None)
    # Similarity increases with length, so a falling median indicates a class dominated by outliers.
    baseline[long_classes] = np.maximum.accumulate(baseline[long_classes])
    thresholds = closeness * baseline
    relaxed_thresholds = np.where(has_enough_texts, baseline - 3 * stddevs, 0)
    thresholds[short_classes] = np.clip(relaxed_thresholds, thresholds / 2, thresholds)[
        short_classes
    ]
    return thresholds


def _predict_language(model: LanguageModel) -> Column:
    labels = pa.array([*model.languages, UNDETERMINED])

    def predict_batch(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        is_scorable = has_letter.to_numpy(zero_copy_only=False)
        vectors, length_class = _compute_tfidf(texts, model.idf)
        # Compute per row so that floating-point rounding does not depend on the rest of the batch.
        similarities = np.vecdot(vectors[:, None], model.centroids)
        nearest = similarities.argmax(axis=1)
        score = np.clip(similarities.max(axis=1), 0, 1).astype(np.float64) * is_scorable
        return to_struct_array(
            lang_pred=labels.take(np.where(is_scorable, nearest, len(model.languages))),
            score=score,
            rejected=~is_scorable
            | (score < model.least_cosines[nearest, length_class]),
            length_class=length_class,
        )

    return apply_in_chunks(
        predict_batch,
        _PREDICTION_SCHEMA,
        [_valid_text(), _has_letter()],
        max_rows=_BATCH_ROWS,
    )
