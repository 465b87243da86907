"""Helpers for reading corpus tables and materializing the results of large shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwarden.sources.scratch import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def materialize_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and have Spark delete its shuffle files immediately.

    Otherwise a full-corpus shuffle occupies disk space until a later garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)
