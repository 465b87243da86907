"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes a session, the previous stage's output, and the data directory. Its result is
materialized as Parquet in the shared directory and read back for the next stage.

Every stage returns empty output for empty input, processes texts without truncation, and passes
extra columns through regardless of their names. Ids, languages and sources may be null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwarden.llm.decontamination import drop_contaminated
from stockwarden.llm.jaccard import drop_near_duplicates
from stockwarden.llm.language import drop_unidentified, fit_languages
from stockwarden.llm.mixing import mix_sources, weights_in_turn
from stockwarden.llm.storage import read_corpus_table, materialize_and_clean_shuffles
from stockwarden.llm.substring_dedup import drop_repeated_passages


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that match no labelled language, are null, or contain no letters.

    Duplicate rows are either all kept or all dropped.
    """
    return drop_unidentified(docs, fit_languages(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster and deduplicate identical rows.

    Texts without words are not clustered and are kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages, drop documents left blank, and recompute ``n_chars``.

    Null and empty texts are kept. Duplicate rows count as one document and get the same edits.
    """
    return drop_repeated_passages(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing a word 10-gram from a benchmark item, or an entire shorter item.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times to match source weights that cycle through 1, 2 and 3.

    Sets the columns ``epoch`` and ``mix_source``. Texts without words are excluded.
    """
    return mix_sources(docs, weights_in_turn).documents()


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("suffix_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mix."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_shuffles(stage(spark, docs, sf_dir))
    return docs
