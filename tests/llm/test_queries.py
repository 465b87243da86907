"""Tests for the corpus jobs against reference SQL, where available, and held-out labels."""

from __future__ import annotations

from collections import Counter
from statistics import fmean
from zlib import crc32

import pytest

from stockwarden.llm import queries, statements
from stockwarden.llm.storage import read_corpus_table
from tests.llm.corpora import spaced_words
from tests.support import assert_matches, connect_duckdb

TABLES = ("documents", "benchmark", "labels", "embeddings", "conversations")


def is_held_out(doc_id, num_folds):
    return crc32(str(doc_id).encode()) % num_folds == 1


def conversations(spark, data_dir):
    return queries.conversation_digests(
        read_corpus_table(spark, data_dir, "conversations")
    )


@pytest.mark.parametrize(
    "job, statement",
    [
        (conversations, "CONVERSATION_DIGESTS"),
        (queries.source_mix, "SOURCE_SIZES"),
        (queries.license_notices, "LICENSE_MENTIONS"),
        (queries.benchmark_contamination, "BENCHMARK_CONTAMINATION"),
        (queries.near_duplicate_groups, "NEAR_DUPLICATE_GROUPS"),
        (queries.text_likelihoods, "UNIGRAM_LIKELIHOODS"),
        (queries.nearest_vectors, "NEAREST_VECTORS"),
        (queries.repeated_passages, "REPEATED_PASSAGES"),
    ],
)
def test_job_matches_reference_sql(spark, small_dir, job, statement):
    conn = connect_duckdb(small_dir, TABLES)
    held_out_ids = [
        n
        for (n,) in conn.sql("SELECT doc_id FROM documents").fetchall()
        if is_held_out(n, 5)
    ]
    conn.execute("CREATE TABLE held_out AS SELECT unnest(?) AS doc_id", [held_out_ids])
    assert (
        assert_matches(job(spark, small_dir), conn.sql(getattr(statements, statement)))
        > 0
    )


def column(data_dir, column_name, table_name="documents"):
    return dict(
        connect_duckdb(data_dir, TABLES)
        .sql(f"SELECT doc_id, {column_name} FROM {table_name}")
        .fetchall()
    )


def test_each_source_is_within_two_percent_of_its_target(spark, medium_dir):
    sources = column(medium_dir, "source")
    rows = queries.source_mix(spark, medium_dir).collect()
    sampled_words = Counter()
    targets = {sources[r.doc_id]: r.target for r in rows}
    for row in rows:
        assert row.taken <= 3 * row.size
        sampled_words[sources[row.doc_id]] += row.taken
    assert sampled_words == pytest.approx(targets, rel=0.02)
    total_words = sum(
        len(spaced_words(text)) for text in column(medium_dir, "text").values()
    )
    assert sum(targets.values()) == pytest.approx(total_words)


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    true_labels = column(medium_dir, "lang")
    rows = queries.document_languages(spark, medium_dir).collect()
    assert all(row.held_out == is_held_out(row.doc_id, 3) for row in rows)
    assert (
        fmean(row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out)
        > 0.98
    )


def test_quality_accuracy_on_held_out_documents(spark, medium_dir):
    true_labels = column(medium_dir, "quality", "labels")
    rows = queries.document_quality(spark, medium_dir).filter("held_out").collect()
    assert not any(row.labelled for row in rows)
    assert (
        fmean(
            row.keep == true_labels[row.doc_id]
            for row in rows
            if row.doc_id in true_labels
        )
        > 0.95
    )
