"""Jobs for book stock, demand and replenishment across the network of hubs and stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwarden.operators import demand, forecast, ledger, replenishment
from stockwarden.plans.inputs import Inputs
from stockwarden.policy import DEFAULT_POLICY, Policy


def stock_ledger(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rebuild the running stock balance per node and product from opening stock and movements."""
    inputs = Inputs(spark, data_dir)
    return ledger.stock_ledger(inputs.events, inputs["opening_stock"], policy)


def scheduled_snapshots(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each node's book stock at every scheduled snapshot time."""
    inputs = Inputs(spark, data_dir)
    opening_stock = inputs["opening_stock"]
    nodes = inputs["dim_node"]
    return ledger.scheduled_snapshots(inputs.events, opening_stock, nodes, policy)


def stock_divergence(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Measure phantom inventory per node and product: last reported vs. book stock at that time."""
    inputs = Inputs(spark, data_dir)
    return ledger.stock_divergence(inputs.events, inputs["opening_stock"], policy)


def demand_multipliers(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the demand multiplier per open store, day and category from the demand calendar."""
    inputs = Inputs(spark, data_dir)
    nodes = inputs["dim_node"]
    products = inputs["dim_product"]
    return demand.demand_multipliers(nodes, products, inputs["demand_calendar"], policy)


def _load_stocked_shelves(inputs: Inputs) -> DataFrame:
    tables = (inputs[name] for name in ("opening_stock", "dim_node", "dim_product"))
    return replenishment.get_stocked_shelves(*tables, inputs.policy)


def expected_demand(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate the first day's demand for every stocked product at every open store."""
    inputs = Inputs(spark, data_dir, policy)
    return demand.expected_demand(
        _load_stocked_shelves(inputs), inputs["demand_calendar"], policy
    )


def baseline_demand_model(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Fit each store's baseline daily sales count, and forecast the window's last month."""
    inputs = Inputs(spark, data_dir)
    nodes = inputs["dim_node"]
    calendar = inputs["demand_calendar"]
    return forecast.baseline_demand_model(inputs.events, nodes, calendar, policy)


def calendar_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply weekend and payday uplift to the clean log's daily sales for demand planning."""
    return demand.calendar_uplift(Inputs(spark, data_dir)["clean_events"])


def return_rates(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare each category's observed return rate with the planned one."""
    inputs = Inputs(spark, data_dir)
    return demand.return_rates(inputs["raw_events"], inputs["dim_product"], policy)


def reorder_needs(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each open store's order quantities for products below their reorder point."""
    inputs = Inputs(spark, data_dir, policy)
    return replenishment.reorder_needs(
        _load_stocked_shelves(inputs), inputs["dim_product"]
    )


def allocate_replenishment(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Allocate limited hub stock to stores, using the mother hub only on a regional stockout."""
    inputs = Inputs(spark, data_dir)
    needs = reorder_needs(spark, data_dir, policy)
    return replenishment.allocate_replenishment(
        needs, inputs["opening_stock"], inputs["dim_node"]
    )


def rebalance_laterally(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Plan transfers from stores with surplus stock to peer stores below their reorder point."""
    return replenishment.rebalance_laterally(
        _load_stocked_shelves(Inputs(spark, data_dir, policy))
    )
