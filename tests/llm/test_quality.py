"""Tests for the co-trained quality classifier on documents with held-out labels."""

from __future__ import annotations

import random
from statistics import fmean

import pytest

from stockwarden.llm import quality
from stockwarden.llm.quality import score_quality
from tests.llm.corpora import documents, edge_case_rows, generate_text, table
from tests.support import assert_same_rows


def labels(spark, rows):
    return table(spark, {"doc_id": "bigint", "quality": "int"}, rows)


def is_good(doc_id):
    return doc_id % 3 > 0


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(18)

    def make_text(doc_id):
        clean_text = generate_text(rng, rng.randint(30, 90))
        # Synthetic low-quality text: all caps with exclamation marks, or navigation menus.
        noisy_text = rng.choice(
            [clean_text.upper().replace(" ", "!! "), clean_text.replace(" ", " | ")]
        )
        return clean_text if is_good(doc_id) else noisy_text

    return [
        (doc_id, make_text(doc_id), "en", rng.choice("abc")) for doc_id in range(600)
    ]


def test_co_training_produces_calibrated_scores_from_few_labels(
    spark, rows, monkeypatch
):
    pseudo_label_batches = []
    original_fit = quality._fit_view

    def fit_spy(view, seed, *batches):
        pseudo_label_batches.extend((view, batch) for batch in batches)
        return original_fit(view, seed, *batches)

    monkeypatch.setattr(quality, "_fit_view", fit_spy)
    labels_df = labels(spark, [(doc_id, int(is_good(doc_id))) for doc_id in range(200)])
    result = score_quality(
        documents(spark, rows), labels_df, max_labels=80, handed_per_round=30
    )
    unlabeled_rows = result.filter("NOT labelled").collect()
    assert len(unlabeled_rows) == 520
    for score_col in ("content_score", "metadata_score", "score"):
        assert all(
            (row[score_col] > 0.5) == is_good(row.doc_id) for row in unlabeled_rows
        )
        assert fmean(row[score_col] for row in unlabeled_rows) == pytest.approx(
            2 / 3, abs=0.06
        )

    assert [len(batch) for _, batch in pseudo_label_batches] == pytest.approx(
        [30, 30, 60, 60, 90, 90], abs=1
    )
    for view, batch in pseudo_label_batches:
        for example in batch.to_pylist():
            assert example["teacher"] != view and example["label"] == is_good(
                example["doc_id"]
            )


def test_handles_edge_case_rows_and_labels_regardless_of_partitioning(spark, rows):
    input_df = documents(spark, rows[:60] + edge_case_rows())
    edge_case_labels = [
        (None, 1),
        (-9, None),
        (-8, 0),
        (-8, 1),
        (-3, 1),
        (-3, 1),
        (12345, 0),
    ]
    labels_df = labels(
        spark,
        [(doc_id, int(is_good(doc_id))) for doc_id in range(30)] + edge_case_labels,
    )
    result = score_quality(input_df, labels_df, rounds=1).collect()
    assert len(result) == input_df.count() and all(
        0 <= row.score <= 1 for row in result
    )
    assert sorted(row.doc_id for row in result if row.labelled) == [-3, -3, *range(30)]
    assert_same_rows(
        score_quality(input_df.repartition(3), labels_df, rounds=1).collect(), result
    )


def test_handles_single_class_empty_labels_and_empty_input(spark, rows):
    input_df = documents(spark, rows[:5])
    positive_only_result = score_quality(
        input_df, labels(spark, [(1, 1)]), rounds=1
    ).collect()
    assert all(row.score > 0.5 for row in positive_only_result)
    assert {
        row.score for row in score_quality(input_df, labels(spark, [])).collect()
    } == {0.5}
    assert score_quality(documents(spark, []), labels(spark, [(1, 1)])).collect() == []
