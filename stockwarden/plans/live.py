"""Incremental jobs. Each processes the available data and stops; the next run resumes from there.

If ``every`` is set to a trigger interval such as "1 minute", a streaming job keeps running instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwarden.operators import flags
from stockwarden.operators.ingest import cast_events
from stockwarden.operators.traits import with_traits
from stockwarden.plans.inputs import Inputs
from stockwarden.policy import DEFAULT_POLICY, Policy
from stockwarden.sources.tables import read_table
from stockwarden.sources.warehouse import Warehouse
from stockwarden.streaming import sinks
from stockwarden.streaming.feed import LIVE, read_event_stream
from stockwarden.streaming.increments import MergedEvents


def _run_stream(
    sink: sinks.Sink, data_dir: str, files_per_batch: int | None, every: str | None
) -> DataFrame:
    query = sink.start(
        read_event_stream(sink.store.spark, data_dir, files_per_batch), every
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return sink.read()


def stream_bronze(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Cast, validate and flag streaming events, routing late arrivals separately.

    The sales medians used by the tax flag are stored before the first micro-batch and reused on
    restart, so a row's flags do not depend on when it arrived.
    """
    inputs = Inputs(spark, data_dir, policy)
    store = Warehouse(spark, warehouse)
    if not store.has(LIVE, "sales_medians"):
        tax_prone = with_traits(inputs.accepted, inputs.formats).filter(
            flags.is_tax_prone()
        )
        store.replace(LIVE, "sales_medians", flags.median_units(tax_prone))
    medians = store.read(LIVE, "sales_medians")
    sink = sinks.BronzeSink(store, inputs.devices, inputs.formats, medians, policy)
    return _run_stream(sink, data_dir, files_per_batch, every).select(
        *("event_id", "node_id", "device_id", "product_id"),
        *("event_timestamp", "arrived_at", "route", "flags"),
    )


def stream_dedup(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Drop exact duplicates from the event stream, including across micro-batches."""
    sink = sinks.DedupSink(Warehouse(spark, warehouse), policy)
    return _run_stream(sink, data_dir, files_per_batch, every)


def stream_daily_totals(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily totals per store, attributing late-arriving events to their event date."""
    sink = sinks.DailyTotalsSink(Warehouse(spark, warehouse), policy)
    return _run_stream(sink, data_dir, files_per_batch, every)


def stream_latest_stock(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the latest stock per store and product, robust to late or future-dated events."""
    sink = sinks.LatestStockSink(Warehouse(spark, warehouse), policy)
    return _run_stream(sink, data_dir, files_per_batch, every)


def incremental_event_merge(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Incrementally load the feed by arrival month, upserting late and resent events."""
    merged = MergedEvents(Warehouse(spark, warehouse))
    merged.load(
        cast_events(read_table(spark, data_dir, "raw_events", with_origin=True))
    )
    return merged.table.read()
