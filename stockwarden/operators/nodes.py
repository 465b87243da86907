"""Bronze table, data quality flags and reports for the node feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwarden.functions.logic import any_of, all_not_null
from stockwarden.operators.flags import names, with_flags
from stockwarden.operators.ingest import Lineage, add_lineage
from stockwarden.operators.skew import join_lookup
from stockwarden.policy import DEFAULT_POLICY, Policy
from stockwarden.sources.csv_files import cast_to_schema
from stockwarden.sources.schemas import NODES
from stockwarden.vocabulary import MOTHER_HUB, NODE_TYPES


def cast_nodes(raw: DataFrame) -> DataFrame:
    """Cast the node feed's capacities, coordinates and opening date. String columns are unchanged."""
    return cast_to_schema(raw, NODES)


def flag_city_corrupt(policy: Policy) -> Column:
    """Flag cities containing characters other than ASCII letters, hyphens and whitespace."""
    return F.col("city").rlike(r"[^A-Za-z\- \t\n\f\r]")


def flag_invalid_node_type(policy: Policy) -> Column:
    """Flag nodes that are neither a store nor a hub."""
    return ~F.col("node_type").isin(*NODE_TYPES)


def flag_orphaned_node(policy: Policy) -> Column:
    """Flag nodes, other than mother hubs, that reference a parent missing from the master data."""
    has_unknown_parent = F.isnotnull("parent_node_id") & F.isnull("parent_in_master")
    return (F.col("node_type") != MOTHER_HUB) & has_unknown_parent


def flag_capacity_overflow(policy: Policy) -> Column:
    """Flag nodes whose three storage zone capacities sum to more than the total capacity."""
    cold_capacity = F.col("capacity_cold_units").cast("bigint")
    total_zone_capacity = (
        cold_capacity + F.col("capacity_beverage_units") + F.col("capacity_dry_units")
    )
    return total_zone_capacity > F.col("capacity_units")


def flag_missing_coordinates(policy: Policy) -> Column:
    """Flag nodes with a null latitude or longitude."""
    return ~all_not_null("lat", "lon")


def flag_out_of_india(policy: Policy) -> Column:
    """Flag coordinates outside the country's bounding box, e.g. swapped latitude and longitude."""
    lat_in_range = F.col("lat").between(*policy.latitude_range)
    lon_in_range = F.col("lon").between(*policy.longitude_range)
    return all_not_null("lat", "lon") & ~(lat_in_range & lon_in_range)


NODE_FLAGS = (
    flag_city_corrupt,
    flag_invalid_node_type,
    flag_orphaned_node,
    flag_capacity_overflow,
    flag_missing_coordinates,
    flag_out_of_india,
)


def overlay_clean_city(nodes: DataFrame, master: DataFrame) -> DataFrame:
    """Add the city from the master data as ``city_clean``."""
    return join_lookup(
        nodes, master.select("node_id", F.col("city").alias("city_clean")), ["node_id"]
    )


def bronze_nodes(
    raw: DataFrame, master: DataFrame, lineage: Lineage, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Cast, trim and flag the node feed. The raw ``city`` value is preserved for auditing."""
    string_cols = [
        name for name, dtype in NODES.items() if dtype == "string" and name != "city"
    ]
    trimmed = cast_nodes(raw).withColumns({name: F.trim(name) for name in string_cols})
    parents = master.select(
        F.col("node_id").alias("parent_node_id"), F.lit(True).alias("parent_in_master")
    )
    enriched = join_lookup(
        overlay_clean_city(trimmed, master), parents, ["parent_node_id"]
    )
    flagged = with_flags(enriched, NODE_FLAGS, policy).select(
        *NODES, "city_clean", *names(NODE_FLAGS)
    )
    return add_lineage(flagged, lineage).withColumn(
        "any_flag", any_of(names(NODE_FLAGS))
    )


def node_quality(bronze: DataFrame) -> DataFrame:
    """Count total, flagged, corrupt-city and orphaned nodes per node type."""
    return bronze.groupBy("node_type").agg(
        F.count("*").alias("nodes"),
        F.count_if("any_flag").alias("flagged"),
        F.count_if("flag_city_corrupt").alias("corrupt_city"),
        F.count_if("flag_orphaned_node").alias("orphaned"),
    )


def corrupt_city_report(bronze: DataFrame) -> DataFrame:
    """Return each corrupt city value alongside the city from the master data."""
    corrupt = bronze.filter("flag_city_corrupt")
    return corrupt.select("node_id", "city", "city_clean", "node_type", "tier")
