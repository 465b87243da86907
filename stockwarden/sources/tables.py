"""Read input tables and build small DataFrames from literals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwarden.sources.csv_files import read_header, read_raw, restore_types
from stockwarden.sources.files import Folder
from stockwarden.sources.schemas import TABLES, Schema, to_ddl
from stockwarden.sources.scratch import materialize


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Resolve a table to ``<name>.parquet``, ``<name>.csv``, or its latest raw-layer version."""
    folder = Folder(spark, data_dir)
    if not folder.has(f"{name}.parquet"):
        if folder.has(f"{name}.csv"):
            return f"{folder.path}/{name}.csv"
        if versions := Folder(spark, f"{folder.path}/{name}").versions():
            return versions[-1]
    return f"{folder.path}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, with_origin: bool = False
) -> DataFrame:
    """Read an input table from a file or folder using its declared schema.

    Columns are matched by name. Missing columns are null, and extra columns are ignored.
    ``with_origin`` adds each row's source file metadata as ``file_path`` and ``file_size``.
    """
    path = resolve_table_path(spark, data_dir, name)
    schema = TABLES[name]
    metadata_columns = ["file_path", "file_size"] if with_origin else []
    projection = ["*", *(f"_metadata.{column}" for column in metadata_columns)]
    if path.endswith(".parquet"):
        return spark.read.schema(to_ddl(schema)).parquet(path).select(*projection)
    if path.endswith(".csv"):
        # Each CSV file must be read by a single task, so materialize it to avoid repeated scans.
        raw_df = materialize(
            read_raw(spark, path, read_header(spark, path)).select(*projection)
        )
    else:
        raw_df = spark.read.parquet(path).select(*projection)
    missing = {
        column: F.lit(None).cast("string") for column in schema.keys() - raw_df.columns
    }
    return restore_types(raw_df.withColumns(missing), schema).select(
        *schema, *metadata_columns
    )


def create_literal_table(
    spark: SparkSession, columns: Sequence[str], rows: Sequence[Sequence[object]]
) -> DataFrame:
    """Create a small DataFrame from literals in the query plan, so no Python worker is needed."""
    literals = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return spark.range(0, 1, numPartitions=1).select(F.inline(literals)).toDF(*columns)


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    columns = (
        F.lit(None).cast(data_type).alias(name) for name, data_type in schema.items()
    )
    return spark.range(1).select(*columns).limit(0)
