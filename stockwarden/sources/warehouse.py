"""Layered, versioned storage for output tables: ``<root>/<layer>/<table>/<version>``.

Replacing a table writes a new version, which becomes visible only once committed. A failed run
therefore leaves the last good version in place, and readers of older versions are unaffected.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from stockwarden.session import run_concurrently
from stockwarden.sources.csv_files import write_csv
from stockwarden.sources.files import SUCCESS_MARKER_OPTIONS, Folder
from stockwarden.sources.parquet_files import write_parquet
from stockwarden.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

REPORTS = "reports"
QUERYABLE_LAYERS = ("raw", "bronze", "silver", "gold", REPORTS)
_LOGGED_REPORT_ROWS = 30


class Warehouse:
    """Reads and writes the tables under one root folder.

    If no root is given, a new folder in the session's shared scratch space is used, which is
    convenient for trial runs. Layers are created on first write.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (root or new_scratch_path(spark, "warehouse")).rstrip("/")

    def path(self, layer: str, name: str) -> str:
        """Return a table's base path."""
        return f"{self.root}/{layer}/{name}"

    def _folder(self, layer: str, name: str) -> Folder:
        return Folder(self.spark, self.path(layer, name))

    def has(self, layer: str, name: str) -> bool:
        """Return whether a table has a committed version."""
        return bool(self._folder(layer, name).versions())

    def current(self, layer: str, name: str) -> str:
        """Return the path of a table's latest committed version, ignoring incomplete writes."""
        if not (versions := self._folder(layer, name).versions()):
            raise FileNotFoundError(
                f"{self.path(layer, name)} is missing or unfinished"
            )
        return versions[-1]

    def superseded(self, layer: str, name: str) -> list[str]:
        """Return the paths of a table's older versions, for a retention job to delete."""
        return self._folder(layer, name).versions()[:-1]

    def read(self, layer: str, name: str) -> DataFrame:
        """Read the current version of a Parquet table. Partition columns come last."""
        return self.spark.read.parquet(self.current(layer, name))

    def replace(
        self, layer: str, name: str, rows: DataFrame, **partitions: Column
    ) -> DataFrame:
        """Replace a whole Parquet table and read it back with the input's columns.

        ``partitions`` maps partition column names, new or existing, to their expressions.
        """
        path = self._folder(layer, name).next_version()
        output_df = rows.withColumns(partitions)
        write_parquet(output_df, path, partitions, **SUCCESS_MARKER_OPTIONS)
        if partitions and not Folder(self.spark, path).names("*=*"):
            # An empty partitioned write creates no data files, so add one to preserve the schema.
            output_df.limit(0).write.parquet(path, mode="append")
        log.info("wrote %s", path)
        return (
            self.spark.read.schema(output_df.schema).parquet(path).select(*rows.columns)
        )

    def export(
        self, layer: str, name: str, rows: DataFrame, compressed: bool = False
    ) -> str:
        """Write a new CSV version with headers, gzipped if ``compressed``, and return its path."""
        path = self._folder(layer, f"{name}.csv").next_version()
        write_csv(rows, path, compressed)
        log.info("wrote %s", path)
        return path

    def create_view(self, layer: str, name: str) -> str:
        """Register a Parquet table's current version as a temp view and return the view name.

        The view is named ``<layer>_<table>``, unless the table name already has the layer prefix.
        """
        view_name = f"{layer}_{name.removeprefix(f'{layer}_')}"
        self.read(layer, name).createOrReplaceTempView(view_name)
        return view_name

    def create_views(self) -> list[str]:
        """Register all queryable Parquet tables as temp views and return the view names."""
        return [
            self.create_view(layer, name)
            for layer in QUERYABLE_LAYERS
            for name in Folder(self.spark, f"{self.root}/{layer}").names("*")
            if not name.endswith(".csv") and self.has(layer, name)
        ]

    def report(self, **reports: DataFrame) -> None:
        """Write each report in full to the reports layer and log its first rows."""
        run_concurrently(
            self.spark, (partial(self._report, *report) for report in reports.items())
        )

    def _report(self, name: str, rows: DataFrame) -> None:
        report_df = self.replace(REPORTS, name, rows)
        if log.isEnabledFor(logging.INFO):
            lines = [
                f"\n  {row.asDict()}" for row in report_df.take(_LOGGED_REPORT_ROWS)
            ]
            log.info("%s:%s", name, "".join(lines) or " nothing to report")
