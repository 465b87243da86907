"""Data profiling and data quality reports for the event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwarden.faults.catalogue import anomaly_summary
from stockwarden.operators import (
    clocks,
    coverage,
    demand,
    duplicates,
    flags,
    outliers,
    prices,
    products,
    profiles,
    silver,
    stock_checks,
)
from stockwarden.operators.bronze import flag_events
from stockwarden.operators.ingest import accept_events
from stockwarden.operators.nodes import flag_city_corrupt
from stockwarden.plans.inputs import Inputs
from stockwarden.policy import DEFAULT_POLICY, Policy
from stockwarden.sources.csv_files import read_typed
from stockwarden.sources.schemas import EVENTS
from stockwarden.sources.scratch import materialize
from stockwarden.sources.warehouse import REPORTS, Warehouse


def anomaly_report(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Export a CSV report with the count and remediation for each of the 25 fault modes."""
    inputs = Inputs(spark, data_dir, policy)
    # Five detectors read a few columns each, so materialize the feed to parse it only once.
    events = materialize(
        inputs.events.drop("session_id", "destination_node", "arrived_at")
    )
    spikes = demand.get_spike_dates(inputs["demand_calendar"])
    spike_days = demand.masked_spike_days(
        demand.count_daily_sales(events), spikes, policy
    )
    findings = {
        2: clocks.dead_hour_events(events, inputs.devices),
        9: inputs["raw_nodes"].filter(flag_city_corrupt(policy)),
        15: coverage.explode_gap_dates(
            coverage.find_gap_dates(events, inputs["dim_node"], policy)
        ),
        21: prices.normalize_prices(inputs["revenue_lines"]).filter("excess_precision"),
        23: spike_days.filter("masked"),
        25: stock_checks.out_of_order_events(events),
    }
    flagged = flag_events(accept_events(events), inputs.devices, inputs.formats, policy)
    report = anomaly_summary(events, flagged, findings)
    path = Warehouse(spark, warehouse).export(REPORTS, "anomaly_report", report)
    return read_typed(spark, path, dict(report.dtypes))


def export_clean_events(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Report health metrics for clean events, export them as CSV and reload with their schema."""
    events = Inputs(spark, data_dir)["clean_events"]
    store = Warehouse(spark, warehouse)
    store.report(clean_events_health=profiles.feed_health(events, policy))
    return read_typed(spark, store.export("exports", "clean_events", events), EVENTS)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column in the feed."""
    return profiles.null_profile(Inputs(spark, data_dir)["raw_events"])


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank event types, nodes, devices, products and return reasons by frequency."""
    return profiles.value_counts(Inputs(spark, data_dir)["raw_events"])


def busiest_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five nodes by event count."""
    return profiles.busiest_nodes(Inputs(spark, data_dir)["raw_events"])


def non_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sample non-numeric values in numeric columns."""
    return profiles.non_numeric_profile(Inputs(spark, data_dir)["raw_events"])


def feed_health(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Summarize the feed in one row: time range, coverage, stock, return reasons and lag."""
    return profiles.feed_health(Inputs(spark, data_dir).events, policy)


def feed_comparison(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare raw and clean events on row count and eight observable fault types."""
    inputs = Inputs(spark, data_dir)
    return profiles.feed_comparison(
        inputs["raw_events"], inputs["clean_events"], policy=policy
    )


def duplicate_census(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Summarize exact duplicates and sub-second near-duplicates in the feed."""
    return duplicates.duplicate_census(Inputs(spark, data_dir).events, policy)


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by hour of day to expose spikes at midnight and at the end of the day."""
    return profiles.hourly_profile(Inputs(spark, data_dir).events)


def observed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct event dates for each node."""
    return coverage.observed_dates(Inputs(spark, data_dir).events, "node_id")


def lag_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of processing lag with 80 equal-width bins."""
    return profiles.lag_histogram(Inputs(spark, data_dir).events)


def median_lag(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the exact median processing lag per node, excluding anomalous lags."""
    inputs = Inputs(spark, data_dir, policy)
    rules = (flags.flag_lag_smear, flags.flag_extreme_lag)
    return silver.median_lag(flags.with_flags(inputs.accepted, rules, policy))


def median_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median quantity of accepted sales per node and product."""
    return flags.median_units(Inputs(spark, data_dir).accepted)


def correction_counts(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count accepted events by the timestamp correction applied in silver."""
    inputs = Inputs(spark, data_dir, policy)
    return silver.correction_counts(
        silver.resolve_timestamps(inputs.accepted, inputs.devices, policy)
    )


def quarantine_summary(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the event count and time range by timestamp quarantine status in silver."""
    inputs = Inputs(spark, data_dir, policy)
    return silver.quarantine_summary(
        silver.resolve_timestamps(inputs.accepted, inputs.devices, policy)
    )


def quantity_profile(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute exact sale and delivery quantity statistics, with the tail and outlier threshold."""
    return profiles.quantity_profile(Inputs(spark, data_dir).events, policy)


def approximate_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct id counts and lag quantiles per event type, for very large feeds."""
    return profiles.approximate_feed_profile(Inputs(spark, data_dir).events)


def cohort_median_ratio(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare median units sold for XML suppliers and all others to detect tax inflation."""
    inputs = Inputs(spark, data_dir, policy)
    return outliers.cohort_median_ratio(inputs.events, inputs.formats)


def weekly_sku_pivot(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Pivot weekly event counts by legacy and current product id to track SKU migrations."""
    product_ids = sorted({*policy.product_aliases, *policy.product_aliases.values()})
    return products.weekly_sku_pivot(Inputs(spark, data_dir).events, product_ids)
