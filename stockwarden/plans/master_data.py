"""Jobs that validate and publish product, supplier, node and scanner master data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stockwarden.operators import network, nodes, validation
from stockwarden.plans.inputs import Inputs
from stockwarden.policy import DEFAULT_POLICY, Policy
from stockwarden.session import run_concurrently
from stockwarden.sources.warehouse import Warehouse


def publish_master_data(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Export the master tables and the flattened hub hierarchy as CSV, and return the hierarchy.

    Data contract violations and stores with an invalid hub hierarchy are written to reports.
    """
    inputs = Inputs(spark, data_dir)
    store = Warehouse(spark, warehouse)
    table_names = ("dim_supplier", "dim_product", "dim_node", "dim_scanner")
    tables = {name: inputs[name] for name in table_names}
    store.report(
        supplier_violations=validation.check_suppliers(tables["dim_supplier"], policy),
        product_violations=validation.check_products(tables["dim_product"]),
        node_violations=validation.check_nodes(tables["dim_node"], policy),
        scanner_violations=validation.check_scanners(tables["dim_scanner"], policy),
        broken_chains=network.check_hierarchy(tables["dim_node"]),
    )
    tables["dim_hub_hierarchy"] = hierarchy = network.flatten_hierarchy(
        tables["dim_node"]
    )
    run_concurrently(
        spark, (partial(store.export, "master", *table) for table in tables.items())
    )
    return hierarchy


def check_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data contract violations in the product table."""
    return validation.check_products(Inputs(spark, data_dir)["dim_product"])


def check_suppliers(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return data contract violations in the supplier table."""
    return validation.check_suppliers(Inputs(spark, data_dir)["dim_supplier"], policy)


def check_nodes(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return data contract violations in the incoming node feed."""
    return validation.check_nodes(
        nodes.cast_nodes(Inputs(spark, data_dir)["raw_nodes"]), policy
    )


def check_scanners(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return data contract violations in the scanner table."""
    return validation.check_scanners(Inputs(spark, data_dir)["dim_scanner"], policy)


def conformed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that satisfy the data contract, with normalized names."""
    return validation.conformed_products(Inputs(spark, data_dir)["dim_product"])


def conformed_nodes(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return node feed rows that satisfy the data contract, ready to load into the master table."""
    typed_nodes = nodes.cast_nodes(Inputs(spark, data_dir)["raw_nodes"])
    return validation.conformed_nodes(typed_nodes, policy)


def check_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stores that do not roll up to a regional hub and a mother hub, with the reasons."""
    return network.check_hierarchy(Inputs(spark, data_dir)["dim_node"])


def check_calendar(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return malformed rules in the demand calendar."""
    inputs = Inputs(spark, data_dir)
    return validation.check_calendar(
        inputs["demand_calendar"], inputs["dim_node"], policy
    )


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys and orphaned foreign keys in the feed and the master tables."""
    inputs = Inputs(spark, data_dir)
    return validation.check_keys(
        {name: inputs[name] for name in validation.PRIMARY_KEYS}
    )


def _load_flagged_nodes(inputs: Inputs) -> DataFrame:
    lineage = inputs.lineage("raw_nodes")
    return nodes.bronze_nodes(
        inputs["raw_nodes"], inputs["dim_node"], lineage, inputs.policy
    )


def node_quality(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count total, flagged, corrupt and orphaned rows in the node feed per node type."""
    return nodes.node_quality(_load_flagged_nodes(Inputs(spark, data_dir, policy)))


def corrupt_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrupt city values in the node feed alongside the city from master data."""
    return nodes.corrupt_city_report(_load_flagged_nodes(Inputs(spark, data_dir)))


def geocode_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each node by zone or city, offsetting stores so map markers do not overlap."""
    inputs = Inputs(spark, data_dir)
    return network.geocode_nodes(inputs["dim_node"], inputs["place_coordinates"])


def devices_per_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each node's scanners, numbered by zone and device id."""
    return network.devices_per_node(Inputs(spark, data_dir)["dim_scanner"])


def attribute_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event a plausible scanner at its node, so faults can be traced to hardware."""
    inputs = Inputs(spark, data_dir)
    events = inputs["raw_events"].select(
        "event_id", "event_type", "node_id", "device_id"
    )
    return network.attribute_device(events, inputs["dim_scanner"])
