"""Tests for language identification on held-out texts."""

from __future__ import annotations

import random

import pytest

from stockwarden.llm.language import (
    drop_unidentified,
    fit_languages,
    identify_languages,
)
from tests.llm.corpora import documents, edge_case_rows, generate_text
from tests.support import assert_same_rows

KNOWN_LANGUAGES = ("en", "fr", "de")


def generate_labeled_texts(seed, count):
    rng = random.Random(seed)
    languages = enumerate(rng.choices(KNOWN_LANGUAGES, k=count))
    return [
        (doc_id, generate_text(rng, rng.randint(8, 200), lang), lang)
        for doc_id, lang in languages
    ]


@pytest.fixture(scope="module")
def model(spark):
    mislabeled_rows = [
        (doc_id, text, "de") for doc_id, text, _ in generate_labeled_texts(1, 45)
    ]
    return fit_languages(
        documents(
            spark, generate_labeled_texts(2, 300) + mislabeled_rows + edge_case_rows()
        ),
        4,
        80,
    )


def test_identifies_held_out_texts_despite_label_noise(spark, model):
    rows = generate_labeled_texts(3, 200)
    mislabeled_rows = [(doc_id, text, "xx") for doc_id, text, _ in rows]
    result = (
        identify_languages(documents(spark, mislabeled_rows), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in result] == [lang for *_, lang in rows]
    assert all(0 < row.score <= 1 and not row.rejected for row in result)
    assert all(model.languages.count(lang) > 1 for lang in KNOWN_LANGUAGES[:2])


def test_rejects_unknown_languages_and_marks_non_alphabetic_text_undetermined(
    spark, model
):
    russian_text = generate_text(random.Random(4), 60, "ru")
    input_df = documents(
        spark, [(1, russian_text), (2, "12 + 3 = 15 €"), *edge_case_rows()]
    )
    result = identify_languages(input_df, model).collect()
    rows_by_id = {row.doc_id: row for row in result}
    assert len(result) == input_df.count()
    assert rows_by_id[1].rejected and rows_by_id[1].lang_pred in KNOWN_LANGUAGES
    assert all(rows_by_id[doc_id][1:] == ("und", 0, True) for doc_id in (2, -9, -8, -7))
    assert rows_by_id[-4].lang_pred == "en" and not rows_by_id[-4].rejected

    filtered_df = drop_unidentified(input_df, model)
    assert filtered_df.columns == input_df.columns
    assert_same_rows(
        filtered_df.select("doc_id").collect(),
        [r[:1] for r in result if not r.rejected],
    )


@pytest.mark.parametrize("words", [8, 60, 2000])
def test_rejects_mislabeled_unknown_language_even_when_heavily_duplicated(spark, words):
    rng = random.Random(7)
    clean_rows = generate_labeled_texts(8, 200)
    # Synthetic Russian texts, deliberately mislabeled as English.
    duplicated_text = generate_text(rng, words, "ru")
    unique_text = generate_text(rng, words, "ru")
    outlier_rows = [(1000 + i, duplicated_text, "en") for i in range(100)] + [
        (2000, unique_text, "en")
    ]
    input_df = documents(spark, clean_rows + outlier_rows)
    filtered_df = drop_unidentified(input_df, fit_languages(input_df))
    assert_same_rows(
        filtered_df.select("doc_id").collect(), [row[:1] for row in clean_rows]
    )


def test_keeps_very_short_texts_in_known_languages(spark):
    rng = random.Random(9)
    rows = [
        (n, generate_text(rng, rng.randint(1, 6), lang), lang)
        for n, lang in enumerate(KNOWN_LANGUAGES * 60)
    ]
    input_df = documents(spark, rows + generate_labeled_texts(10, 200))
    assert (
        drop_unidentified(input_df, fit_languages(input_df)).count() == input_df.count()
    )


def test_multiple_centroids_cover_language_with_two_scripts(spark):
    rng = random.Random(5)
    rows = [
        (n, generate_text(rng, 50, lang), "two")
        for n, lang in enumerate(["ru", "de"] * 30)
    ]
    model = fit_languages(
        documents(spark, rows[:40] + [(99, generate_text(rng, 50), "en")])
    )
    result = identify_languages(documents(spark, rows[40:]), model).collect()
    assert all(row.lang_pred == "two" and row.score > 0.72 for row in result)


def test_model_is_independent_of_ids_and_partitioning(spark):
    rows = generate_labeled_texts(6, 90)
    renumbered_df = documents(spark, [(0, *row[1:]) for row in rows]).repartition(5)
    expected, actual = (
        fit_languages(df, 2, 10) for df in (documents(spark, rows), renumbered_df)
    )
    assert (expected.centroids == actual.centroids).all()
    assert (expected.least_cosines == actual.least_cosines).all()


def test_empty_input_and_empty_training_set(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
    empty_model = fit_languages(documents(spark, []))
    result = identify_languages(
        documents(spark, [(1, "words"), (2, None)]), empty_model
    )
    assert sorted(result.collect()) == [(1, "und", 0, False), (2, "und", 0, True)]
