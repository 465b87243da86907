"""Jobs that apply repairs to the feed, individually or as an ordered pipeline."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from stockwarden.functions.clock import event_month, in_first_second, in_last_second
from stockwarden.functions.events import is_type
from stockwarden.operators import (
    clocks,
    coverage,
    duplicates,
    flags,
    healing,
    prices,
    products,
    repairs,
    stock_checks,
)
from stockwarden.operators.ingest import filter_timestamped
from stockwarden.plans.inputs import Inputs
from stockwarden.policy import DEFAULT_POLICY, Policy
from stockwarden.sources.schemas import ARRIVED_EVENTS, EVENTS
from stockwarden.sources.warehouse import Warehouse
from stockwarden.vocabulary import RETURN, SALE, SHELF_KEYS

_SALE_AUDIT_COLUMNS = (
    "event_id",
    *SHELF_KEYS,
    "event_timestamp",
    "units_sold_original",
    "units_sold",
)


def silver_healed_events(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Apply all repairs in order and publish the repaired event table.

    The stored table also includes each repaired column's original value and a flag per repair.
    """
    inputs = Inputs(spark, data_dir, policy)
    store = Warehouse(spark, warehouse)
    dims = (inputs["dim_product"], inputs["dim_node"])
    result = healing.heal_events(
        inputs.accepted, inputs.devices, inputs.formats, *dims, policy
    )
    stored = store.replace("silver", "healed_events", result.events)
    store.report(repairs=healing.build_repair_report(replace(result, events=stored)))
    return stored.select(*EVENTS, "source")


def repair_device_clocks(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Correct timestamps affected by dead clock batteries or double-applied time zone offsets."""
    inputs = Inputs(spark, data_dir, policy)
    return clocks.repair_device_clocks(inputs.events, inputs.devices).select(
        "event_id",
        "node_id",
        "device_id",
        "event_timestamp_raw",
        "event_timestamp",
        "correction",
    )


def recover_event_times(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Use processing lag to recover timestamps lost to buffered uploads or midnight truncation."""
    inputs = Inputs(spark, data_dir, policy)
    # Only the few events at a day boundary can have either fault, so filter before joining scanners.
    at_day_boundary = in_first_second("event_timestamp") | in_last_second(
        "event_timestamp"
    )
    candidates = filter_timestamped(inputs.events).filter(at_day_boundary)
    flagged = flags.with_temporal_flags(candidates, inputs.devices, policy)
    return clocks.recover_event_times(flagged, policy).select(
        *("event_id", "node_id", "device_id", "arrived_at"),
        *("fault", "event_timestamp_raw", "event_timestamp", "recovered"),
    )


def deduplicate_events(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Remove exact duplicates and sub-second near-duplicates, keeping the first occurrence.

    The stored table retains the duplicates with a marker, and their counts are written to a report.
    """
    events = Inputs(spark, data_dir).events
    store = Warehouse(spark, warehouse)
    marked = duplicates.mark_duplicates(events.select(*ARRIVED_EVENTS), policy)
    stored = store.replace("silver", "marked_duplicates", marked)
    store.report(dropped_copies=duplicates.dropped_copies(stored))
    return duplicates.drop_marked_duplicates(stored)


def impute_return_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing return reasons with the most probable value for the store and category."""
    inputs = Inputs(spark, data_dir)
    returns = inputs.events.filter(is_type(RETURN))
    return repairs.impute_return_reasons(returns, inputs["dim_product"]).select(
        "event_id", *SHELF_KEYS, "category", "units_rto", "rto_reason", "imputed"
    )


def repair_values(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Repair product ids, case counts reported as units and negative stock, with an audit trail."""
    inputs = Inputs(spark, data_dir, policy)
    return repairs.repair_values(inputs.events, inputs.formats, policy).select(
        *("event_id", "node_id", "event_timestamp"),
        *("product_id_original", "product_id", "sku_migrated"),
        *("units_transferred_original", "units_transferred", "cases_converted"),
        *("stock_on_hand_original", "stock_on_hand", "stock_adjustment_error"),
    )


def remove_gst(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Remove GST from sales quantities inflated by XML suppliers' systems."""
    inputs = Inputs(spark, data_dir, policy)
    repaired = repairs.remove_gst(
        inputs.events.filter(is_type(SALE)), inputs.formats, policy
    )
    return repaired.select(*_SALE_AUDIT_COLUMNS, "gst_removed")


def cap_outliers(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Flag mistyped sales quantities and cap them at the mean plus three standard deviations."""
    repaired = repairs.cap_outliers(
        Inputs(spark, data_dir).events.filter(is_type(SALE)), policy
    )
    return repaired.select(*_SALE_AUDIT_COLUMNS, "fat_finger_anomaly")


def round_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round processing lag to two decimal places to remove floating-point noise."""
    lag_col = "processing_lag_hours"
    repaired = repairs.round_precision(Inputs(spark, data_dir).events, lag_col)
    return repaired.select(
        "event_id", "node_id", f"{lag_col}_original", lag_col, "precision_rounded"
    )


def normalize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse decimal commas in billed prices, flag excess precision and round to two decimals."""
    return prices.normalize_prices(Inputs(spark, data_dir)["revenue_lines"])


def remove_price_tax(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the tax-exclusive price of each revenue line and flag tax-inclusive lines."""
    inputs = Inputs(spark, data_dir)
    return prices.remove_price_tax(
        inputs["revenue_lines"], inputs["dim_product"], policy
    )


def revenue_without_tax(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Remove tax from prices billed by XML suppliers and compute net revenue per line."""
    inputs = Inputs(spark, data_dir, policy)
    revenue_lines = inputs["revenue_lines"]
    dim_product = inputs["dim_product"]
    return prices.revenue_without_tax(
        revenue_lines, dim_product, inputs.formats, policy
    )


def mark_out_of_order(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write accepted events to silver, flagging out-of-order sales per node and product."""
    marked = stock_checks.mark_out_of_order(
        Inputs(spark, data_dir).accepted.select(*EVENTS)
    )
    store = Warehouse(spark, warehouse)
    return store.replace(
        "silver", "marked_out_of_order", marked, event_month=event_month()
    )


def fill_blackouts(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Impute a stock row for each day on which an open store reported no events."""
    inputs = Inputs(spark, data_dir)
    return coverage.fill_blackouts(inputs.events, inputs["dim_node"], policy)


def split_late_events(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write events partitioned by whether they were reported more than two days late."""
    store = Warehouse(spark, warehouse)
    is_late = clocks.reported_late(policy)
    events = Inputs(spark, data_dir).events.select(*EVENTS, is_late.alias("is_late"))
    return store.replace("gold", "events_by_lateness", events, is_late=is_late)


def resequence_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore event-time order per store and product, and identify out-of-order arrivals."""
    return clocks.resequence_events(Inputs(spark, data_dir).events)


def sku_history(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish an SCD Type 2 history of product ids for tracking trends across SKU migrations."""
    history = products.sku_history(Inputs(spark, data_dir).events, policy)
    return Warehouse(spark, warehouse).replace("gold", "dim_sku_history", history)
