"""Jobs that detect faults by comparing events with each other or with other tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwarden.operators import (
    clocks,
    coverage,
    demand,
    duplicates,
    outliers,
    prices,
    products,
    stock_checks,
    transfers,
)
from stockwarden.plans.inputs import Inputs
from stockwarden.policy import DEFAULT_POLICY, Policy


def dead_hour_events(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """List overnight events from old firmware, which suggest a time zone offset applied twice."""
    inputs = Inputs(spark, data_dir, policy)
    output_cols = ("event_id", "event_type", "node_id", "device_id", "event_timestamp")
    return clocks.dead_hour_events(inputs.events.select(*output_cols), inputs.devices)


def device_clock_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scanners with faulty clocks from their share of night-time and midnight events."""
    inputs = Inputs(spark, data_dir)
    return clocks.device_clock_profile(inputs.events, inputs.devices)


def sessions_spanning_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scanner sessions that span multiple dates, which suggests clock skew."""
    return clocks.sessions_spanning_dates(Inputs(spark, data_dir).events)


def session_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each event's recorded session key with one derived from its node, date and type."""
    compared = clocks.compare_session_keys(Inputs(spark, data_dir).events)
    return compared.select(
        "event_id", "event_timestamp", "session_id", "derived_session_id", "matches"
    )


def timestamp_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buffered uploads: more than ten events from one scanner with the same timestamp."""
    return clocks.timestamp_bursts(Inputs(spark, data_dir).events)


def arrival_delay(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """List events that arrived over a day late or are timestamped after their arrival."""
    output_cols = ("event_id", "node_id", "device_id", "event_timestamp", "arrived_at")
    return clocks.arrival_delay(
        Inputs(spark, data_dir).events.select(*output_cols), policy
    )


def as_known_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's daily sales as of the day's close with the final figures."""
    return clocks.as_known_at(Inputs(spark, data_dir).events)


def subsecond_echoes(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """List near-duplicate sales: under a second after another for the same store and product."""
    return duplicates.subsecond_echoes(Inputs(spark, data_dir).events, policy)


def session_duplicates(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Classify sales repeated within a session as double taps, retries or legitimate repeats."""
    return duplicates.session_duplicates(Inputs(spark, data_dir).events, policy)


def coverage_gaps(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """List store-days with no events, and flag the ten stores with the most gaps."""
    inputs = Inputs(spark, data_dir)
    return coverage.coverage_gaps(inputs.events, inputs["dim_node"], policy)


def snapshot_completeness(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Check each open store-day for four snapshots, distinguishing outages from skipped counts."""
    inputs = Inputs(spark, data_dir)
    return coverage.snapshot_completeness(inputs.events, inputs["dim_node"], policy)


def ghost_sales(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """List and classify sales that exceed the remaining stock, with the preceding delivery."""
    return stock_checks.ghost_sales(Inputs(spark, data_dir).events, policy)


def return_balance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find returns after which stock rose by less than the returned units."""
    return stock_checks.return_balance_breaks(Inputs(spark, data_dir).events)


def phantom_replenishment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged deliveries that the store's next stock snapshot does not reflect."""
    return stock_checks.phantom_replenishment(Inputs(spark, data_dir).events)


def out_of_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales with less stock than the last delivery implies: out-of-order or missing events."""
    return stock_checks.out_of_order_events(Inputs(spark, data_dir).events)


def unmatched_transfers(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find store receipts with no matching dispatch from the source hub in the dispatch window."""
    inputs = Inputs(spark, data_dir)
    return transfers.unmatched_transfers(
        inputs.events, inputs["hub_dispatches"], policy
    )


def pair_transfers_with_sales(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Pair each delivery with the earliest-arriving sale of its product and store within a day."""
    return transfers.pair_transfers_with_sales(
        Inputs(spark, data_dir).events, policy=policy
    )


def case_multiple_transfers(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Show which suppliers deliver in whole cases, to reveal unit-of-measure mismatches."""
    inputs = Inputs(spark, data_dir)
    return transfers.case_multiple_transfers(
        inputs.events, inputs["dim_product"], policy
    )


def return_outliers(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find unusually large returns after which stock on hand is near zero."""
    return outliers.return_outliers(Inputs(spark, data_dir).events, policy=policy)


def grouped_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales that are high outliers for their store and category, or for store capacity."""
    inputs = Inputs(spark, data_dir)
    return outliers.grouped_outliers(
        inputs.events, inputs["dim_node"], inputs["dim_product"]
    )


def iterative_outlier_limits(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute a three-sigma sales limit per product that is robust to extreme data entry errors."""
    return outliers.iterative_outlier_limits(Inputs(spark, data_dir).events, policy)


def unit_price_step(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find the date from which a product is billed above its base price, e.g. with tax included."""
    inputs = Inputs(spark, data_dir)
    return prices.unit_price_step(
        inputs["revenue_lines"], inputs["dim_product"], policy
    )


def sku_succession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product id's active date range and any successor ids that start when it ends."""
    return products.sku_succession(Inputs(spark, data_dir).events)


def masked_spike_days(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Flag known peak demand days with unexpectedly few sales in the feed."""
    inputs = Inputs(spark, data_dir)
    spikes = demand.get_spike_dates(inputs["demand_calendar"])
    return demand.masked_spike_days(
        demand.count_daily_sales(inputs.events), spikes, policy
    )


def peer_demand_divergence(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find days when a store's sales fell while sales at peer stores under the same hub rose."""
    inputs = Inputs(spark, data_dir)
    return demand.peer_demand_divergence(inputs.events, inputs["dim_node"], policy)
