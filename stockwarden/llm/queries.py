"""Corpus query jobs. Each takes a Spark session and a data directory and returns a report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwarden.llm.chat import (
    to_reply_chains,
    format_reply_trees,
    parse_turns,
    extract_loss_text,
)
from stockwarden.llm.decontamination import find_contamination
from stockwarden.llm.jaccard import jaccard_join
from stockwarden.llm.language import fit_languages, identify_languages
from stockwarden.llm.licenses import scan_licenses
from stockwarden.llm.lm_scoring import score_texts
from stockwarden.llm.mixing import mix_sources, weights_in_turn
from stockwarden.llm.quality import score_quality
from stockwarden.llm.storage import read_corpus_table
from stockwarden.llm.substring_dedup import remove_repeats
from stockwarden.llm.top_k import top_inner_products


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the held-out fold. Null IDs are never held out."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(1)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed back from the output."""
    formatted = F.col("formatted")
    parsed = format_reply_trees(to_reply_chains(turns)).withColumns(
        {
            "turns": parse_turns(formatted),
            "loss": extract_loss_text(formatted, F.col("loss_spans")),
        }
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document, with source weights cycling through 1, 2, 3."""
    mix = mix_sources(
        _read_documents(spark, data_dir), weights_in_turn, keep=["doc_id", "source"]
    )
    source_stats = [
        (source, size, mix.targets[source]) for source, size in mix.sizes.items()
    ]
    sources = spark.createDataFrame(
        source_stats, "source string, source_size long, target double"
    )
    # Safe to broadcast: there is one source per pattern, and the count was already validated.
    joined = mix.choices.join(
        F.broadcast(sources), F.col("row.source").eqNullSafe(sources["source"])
    )
    sampled_words = (F.col("size") * F.size("uses")).alias("taken")
    return joined.select("row.doc_id", "size", "source_size", "target", sampled_words)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 20% of the labels."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out(5))
    scored = score_quality(_read_documents(spark, data_dir), labels)
    return scored.withColumns(
        {"held_out": _is_held_out(5), "keep": F.col("score") >= 0.5}
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the license mentions and matched license notices in each document."""

    def join_distinct(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.word").alias("first_word"),
        F.array_max("mentions.word").alias("last_word"),
        join_distinct(F.col("mentions.label")).alias("base_labels"),
        join_distinct(F.concat("mentions.label", "matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("score"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a benchmark 10-gram."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count at shingle Jaccard similarity >= 0.8."""
    members = jaccard_join(_read_documents(spark, data_dir), components=True).members
    return members.select("doc_id", "n_shingles", "component_id", "n_links")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    documents = _read_documents(spark, data_dir)
    predictions = identify_languages(
        documents, fit_languages(documents.filter(~_is_held_out(3)))
    )
    held_out = _is_held_out(3).alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "rejected")


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on 80% of the documents."""
    scored = score_texts(_read_documents(spark, data_dir), training=~_is_held_out(5))
    metric_columns = scored.drop("doc_id", "training").columns
    return scored.select(
        "doc_id", (~F.col("training")).alias("held_out"), *metric_columns
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 inner products for each vector whose ID is a multiple of 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return top_inner_products(vectors.filter(F.col("vec_id") % 100 == 0), vectors)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removals when only the first copy of each 100-byte passage is kept."""
    return remove_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
