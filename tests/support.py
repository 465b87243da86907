"""Helpers for building test data and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stockwarden.plans.sql import statement
from stockwarden.sources.schemas import ARRIVED_EVENTS, TABLES, Schema, to_ddl

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}


def parse_datetime(text: str) -> datetime:
    """Parse an ISO 8601 local timestamp into a datetime."""
    return datetime.fromisoformat(text)


def create_arrow_table(schema: Schema, rows: Iterable[Mapping]) -> pa.Table:
    """Create an Arrow table from dictionaries, filling missing columns with null."""
    fields = [(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def create_df(
    spark: SparkSession, schema: Schema, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from dictionaries using the given schema."""
    return spark.createDataFrame(create_arrow_table(schema, rows), to_ddl(schema))


def events(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Create typed events. Each row overrides a default sale of one product at one node."""
    defaults = {
        "event_type": "customer_fulfillment",
        "event_timestamp": parse_datetime("2026-01-05 12:00"),
        "node_id": "DS_A",
        "product_id": "PROD_002",
        "units_sold": 1,
        "stock_on_hand": 50,
        "arrived_at": parse_datetime("2026-01-05 13:00"),
    }
    records = (
        {"event_id": f"E{index}", **defaults, **row} for index, row in enumerate(rows)
    )
    return create_df(spark, ARRIVED_EVENTS, records)


def write_tables(
    folder: Path, tables: Mapping[str, Sequence[Mapping]], files: int = 1
) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in TABLES.items():
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in range(files):
            rows = tables.get(name, [])[part::files]
            pq.write_table(
                create_arrow_table(schema, rows),
                folder / f"{name}.parquet/{part}.parquet",
            )
    return str(folder)


def connect_duckdb(
    data_dir: str, tables: Iterable[str] = TABLES
) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection and register the tables in `data_dir` as views."""
    connection = duckdb.connect()
    for name in tables:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def query_records(data_dir: str, query: str) -> list[dict]:
    """Run a DuckDB query on the tables in `data_dir` and return the rows as dictionaries."""
    result = connect_duckdb(data_dir).sql(query)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def values(df: DataFrame, column: str, order: str = "event_id") -> list:
    """Collect a column's values, sorted by the `order` column."""
    return [row[column] for row in df.orderBy(order).collect()]


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows are equal ignoring order, with a 1e-9 relative tolerance for floats."""

    def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
        def sort_key(row: tuple) -> list[str]:
            return [
                f"{cell + 0.0:.5e}" if isinstance(cell, float) else repr(cell)
                for cell in row
            ]

        return sorted(map(tuple, rows), key=sort_key)

    def values_equal(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(values_equal, actual_row, expected_row)
        ), f"\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, statement_name: str, data_dir: str) -> int:
    """Assert that types and rows match the named SQL statement. Return the row count."""
    return assert_matches(
        result_df, connect_duckdb(data_dir).sql(statement(statement_name))
    )


def assert_matches(result_df: DataFrame, expected: duckdb.DuckDBPyRelation) -> int:
    """Assert that types and rows match on the columns in `expected`. Return the row count."""
    projected_df = result_df.select(*expected.columns)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert projected_df.dtypes == list(
        zip(expected.columns, expected_types)
    ), projected_df.dtypes
    expected_rows = expected.fetchall()
    assert_same_rows(projected_df.collect(), expected_rows)
    return len(expected_rows)
