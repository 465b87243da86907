"""Read and write UTF-8 CSV with a header row, preserving string values exactly.

Spark's defaults trim surrounding whitespace, treat backslashes as escapes and end a row at any line
break. The options here disable all three. Empty strings and nulls are both read back as null.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwarden.functions.parsing import parse_as
from stockwarden.sources.files import SUCCESS_MARKER_OPTIONS, Folder
from stockwarden.sources.schemas import Schema, all_text, to_ddl

_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable (one task reads each file), so keep them small.
_ROWS_PER_FILE = 1_000_000
_GZIP = {"compression": "gzip", "zlib.compress.level": "THREE"}


def write_csv(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Write a DataFrame as a directory of CSV files. Raises FileExistsError if the path exists."""
    if Folder(df.sparkSession, path).exists():
        raise FileExistsError(f"{path} exists already")
    string_df = df.select(*(F.col(name).cast("string") for name in df.columns))
    writer = string_df.write.options(
        **_DIALECT, **SUCCESS_MARKER_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE
    )
    writer.options(**(_GZIP if compressed else {})).csv(
        path, quoteAll=True, lineSep="\n"
    )


def read_raw(spark: SparkSession, path: str, columns: Iterable[str]) -> DataFrame:
    """Read CSV files as unmodified strings. Fails if the header does not match ``columns``."""
    reader = spark.read.schema(to_ddl(all_text(columns))).options(**_DIALECT)
    return reader.csv(path, multiLine=True, enforceSchema=False)


def read_typed(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read CSV files with the given schema; unparseable values become null."""
    return restore_types(read_raw(spark, path, schema), schema)


def restore_types(df: DataFrame, schema: Schema) -> DataFrame:
    """Cast columns that were serialized as strings back to their original types."""

    def cast_column(name: str, dtype: str) -> Column:
        column = F.col(name)
        # Double columns may contain NaN or infinity, which must survive the round trip.
        return column.try_cast(dtype) if dtype == "double" else parse_as(column, dtype)

    return df.withColumns(
        {name: cast_column(name, dtype) for name, dtype in schema.items()}
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the CSV header."""
    return spark.read.options(**_DIALECT).csv(path, multiLine=True).columns


def cast_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Cast string columns to their schema types; unparseable values become null."""
    return df.withColumns(
        {
            name: parse_as(F.col(name), dtype)
            for name, dtype in schema.items()
            if dtype != "string"
        }
    )
