"""Raw event ingestion: type casting, rejection of invalid rows and lineage."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwarden.functions.logic import all_not_null
from stockwarden.functions.parsing import (
    parse_decimal_comma,
    parse_quantity,
    parse_time,
    parse_whole,
)

# Typed event columns, plus the raw values of the two fields that are most often malformed.
CAST_COLUMNS = (
    "event_id",
    "event_type",
    "event_timestamp",
    "node_id",
    "device_id",
    "product_id",
    "units_sold_raw",
    "units_sold",
    "units_rto",
    "units_transferred",
    "stock_on_hand",
    "source_node",
    "destination_node",
    "processing_lag_hours_raw",
    "processing_lag_hours",
    "rto_reason",
    "session_id",
)

# ID prefixes for stores, regional hubs and mother hubs.
NODE_ID_PREFIXES = ("DS", "RH", "MH")


@dataclass(frozen=True)
class Lineage:
    """The data source and start time of a run, shared by all of its tables."""

    source: str
    run_time: datetime = field(default_factory=lambda: datetime.now(UTC))


def add_lineage(df: DataFrame, lineage: Lineage) -> DataFrame:
    """Add the ``ingested_at`` and ``source_file`` lineage columns."""
    return df.withColumns(
        {"ingested_at": F.lit(lineage.run_time), "source_file": F.lit(lineage.source)}
    )


def cast_events(raw: DataFrame) -> DataFrame:
    """Cast the raw string columns. Unparseable values become null instead of failing the job."""
    raw_units_sold = F.col("units_sold")
    raw_lag = F.col("processing_lag_hours")
    return raw.withColumns(
        {
            "event_timestamp": parse_time(F.col("event_timestamp")),
            "units_sold_raw": raw_units_sold,
            "units_sold": parse_quantity(raw_units_sold),
            "units_rto": parse_whole(F.col("units_rto")),
            "units_transferred": parse_whole(F.col("units_transferred")),
            "stock_on_hand": parse_whole(F.col("stock_on_hand")),
            "processing_lag_hours_raw": raw_lag,
            "processing_lag_hours": parse_decimal_comma(raw_lag),
        }
    )


def with_pushdown_barrier(events: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on the given typed columns so they are parsed only once.

    Spark pushes a filter down by inlining the parsing expression, so each predicate on a timestamp
    would parse it again. Exploding the value from a single-element array prevents this for the
    given columns, while filters on other columns are still pushed down to the file scan.
    """
    for name, dtype in events.dtypes:
        if name in columns and dtype != "string":
            events = events.withColumn(name, F.explode(F.array(name)))
    return events


def filter_not_null(events: DataFrame, *columns: str) -> DataFrame:
    """Return the typed events where all of the given columns are non-null."""
    return with_pushdown_barrier(events, *columns).filter(all_not_null(*columns))


def filter_timestamped(events: DataFrame) -> DataFrame:
    """Return the typed events with a non-null timestamp."""
    return filter_not_null(events, "event_timestamp")


def lacks_identity() -> Column:
    """Return whether the event ID, node ID and timestamp are all null."""
    return F.isnull("event_id") & F.isnull("node_id") & F.isnull("event_timestamp")


def rejection_reason() -> Column:
    """Return the reason a typed event is rejected from the bronze layer, or null if accepted."""
    is_valid_node_id = F.substring("node_id", 1, 2).isin(*NODE_ID_PREFIXES) & (
        F.length("node_id") > 2
    )
    return F.when(lacks_identity(), "invalid_event_type").when(
        ~is_valid_node_id, "invalid_node_id"
    )


def accept_events(events: DataFrame) -> DataFrame:
    """Return the typed events that have no rejection reason."""
    return events.filter(rejection_reason().isNull())


def get_rejected_events(events: DataFrame, lineage: Lineage) -> DataFrame:
    """Return the typed events excluded by ``accept_events``, with rejection reason and lineage."""
    with_reason = events.select(
        *CAST_COLUMNS, rejection_reason().alias("rejection_reason")
    )
    return add_lineage(with_reason.filter(F.isnotnull("rejection_reason")), lineage)
