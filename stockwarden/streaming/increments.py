"""Load the feed incrementally by arrival month, without rebuilding existing data."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwarden.functions.clock import midnight, year_month
from stockwarden.functions.logic import any_of, null_as_zero, sort_prefix
from stockwarden.operators.ingest import lacks_identity
from stockwarden.sources.incremental import MergeTable
from stockwarden.sources.schemas import ARRIVED_EVENTS, get_event_schema
from stockwarden.sources.warehouse import Warehouse
from stockwarden.streaming.feed import LIVE
from stockwarden.vocabulary import SHELF_KEYS

log = logging.getLogger(__name__)

_EVENT_KEYS = ("event_id", *SHELF_KEYS, "event_timestamp")
_VALUE_COLUMNS = ("event_type", "units_sold", "stock_on_hand")
_SCHEMA = {
    **get_event_schema(*_EVENT_KEYS, *_VALUE_COLUMNS),
    "copies": "bigint",
    "first_arrived_at": "timestamp_ntz",
    "last_arrived_at": "timestamp_ntz",
}


@dataclass(frozen=True)
class Increment:
    """The rows in a set of feed files that arrived in one calendar month."""

    # Arrival month as YYYYMM (e.g. 202603), or 0 for rows with a null arrival time.
    month: int
    # File sizes, keyed by path.
    files: Mapping[str, int]

    def rows(self) -> Column:
        """Return a predicate for this increment that lets Spark skip other files and row groups."""
        arrived_at = F.col("arrived_at")
        in_files = F.col("file_path").isin(*self.files)
        if not self.month:
            return in_files & arrived_at.isNull()
        start_date = date(*divmod(self.month, 100), 1)
        end_date = (start_date + timedelta(days=31)).replace(day=1)
        return (
            in_files
            & (arrived_at >= midnight(start_date))
            & (arrived_at < midnight(end_date))
        )


def _get_pending_increments(
    increments: Sequence[Increment], table: MergeTable
) -> list[Increment]:
    """Return the increments restricted to files not yet loaded for their month."""
    progress, pending = table.progress, []
    loaded_sizes = {
        path: size for files in progress.values() for path, size in files.items()
    }
    for increment in increments:
        for path, size in increment.files.items():
            if loaded_sizes.get(path, size) != size:
                raise ValueError(
                    f"{path} changed after it was loaded; land new rows in new files"
                )
        loaded = progress.get(str(increment.month), {})
        if files := {
            path: size for path, size in increment.files.items() if path not in loaded
        }:
            pending.append(Increment(increment.month, files))
    return pending


def _merge_increments(
    table: MergeTable, df: DataFrame, increments: Sequence[Increment]
) -> None:
    """Merge the given increments and mark them as loaded in the same commit."""
    previous = table.progress
    progress = {
        str(inc.month): previous.get(str(inc.month), {}) | inc.files
        for inc in increments
    }
    table.merge(df.filter(any_of(inc.rows() for inc in increments)), progress)


def _deduplicate_event_versions(versions: DataFrame) -> DataFrame:
    merged_df = versions.groupBy(sort_prefix(*_EVENT_KEYS), *_EVENT_KEYS).agg(
        F.max(F.struct("last_arrived_at", *_VALUE_COLUMNS)).alias("latest"),
        F.sum("copies").alias("copies"),
        F.min("first_arrived_at").alias("first_arrived_at"),
    )
    return merged_df.select(*_EVENT_KEYS, "latest.*", "copies", "first_arrived_at")


class MergedEvents:
    """Deduplicated events, each with its latest values by arrival time and its delivery count.

    The main and quarantine tables each track which months of which files they have loaded. Files
    may therefore land in any order and contain any arrival times, and reloading one is a no-op.
    Files are identified by path and must not be modified or moved after loading.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        spark = warehouse.spark
        path = warehouse.path(LIVE, "merged_events")
        self.table = MergeTable(
            spark, path, _SCHEMA, _deduplicate_event_versions, _EVENT_KEYS
        )
        self.quarantine = MergeTable(
            spark, f"{path}_quarantine", ARRIVED_EVENTS, lambda df: df
        )

    def load(self, events_df: DataFrame) -> None:
        """Upsert new typed events month by month. Requires ``file_path`` and ``file_size``."""
        files_by_month = defaultdict(dict)
        files_df = events_df.select(
            null_as_zero(year_month("arrived_at")), "file_path", "file_size"
        )
        for month, path, size in files_df.distinct().collect():
            files_by_month[month][path] = size
        increments = [
            Increment(month, files_by_month[month]) for month in sorted(files_by_month)
        ]

        if pending := _get_pending_increments(increments, self.quarantine):
            _merge_increments(
                self.quarantine, events_df.filter(lacks_identity()), pending
            )
        arrived_at = F.col("arrived_at")
        versions_df = events_df.filter(~lacks_identity()).withColumns(
            {
                "copies": F.lit(1),
                "first_arrived_at": arrived_at,
                "last_arrived_at": arrived_at,
            }
        )
        for increment in _get_pending_increments(increments, self.table):
            _merge_increments(self.table, versions_df, [increment])
            log.info(
                "merged the arrivals of %s in %d files",
                increment.month,
                len(increment.files),
            )
