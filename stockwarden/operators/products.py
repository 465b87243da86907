"""Product ID tracking: SKU lifespans, renames and version history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwarden.functions.clock import event_date
from stockwarden.functions.events import canonical_product
from stockwarden.operators.clocks import is_future_dated
from stockwarden.operators.ingest import filter_not_null
from stockwarden.operators.skew import join_lookup
from stockwarden.policy import DEFAULT_POLICY, Policy
from stockwarden.sources.scratch import materialize


def with_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product's ``category``, or null for an unknown product."""
    return join_lookup(df, products.select("product_id", "category"), ["product_id"])


def compute_sku_lifespans(events: DataFrame) -> DataFrame:
    """Compute each product ID's event count and date range, excluding future-dated events."""
    return (
        filter_not_null(events, "product_id", "event_timestamp")
        .filter(~is_future_dated())
        .groupBy("product_id")
        .agg(
            F.count("*").alias("events"),
            F.min("event_timestamp").cast("date").alias("first_date"),
            F.max("event_timestamp").cast("date").alias("last_date"),
        )
    )


def sku_succession(events: DataFrame, tolerance_days: int = 1) -> DataFrame:
    """Return each ID's lifespan and successors: IDs that start near its last date and end later.

    IDs with the same lifespan share successors, so lifespans are deduplicated before the join.
    """
    lifespan_keys = ["first_date", "last_date"]
    lifespans = materialize(compute_sku_lifespans(events))
    candidates = lifespans.select(
        F.col("product_id").alias("heir"),
        F.col("first_date").alias("handover"),
        F.col("last_date").alias("heir_last_date"),
    )
    cutover_dates = F.sequence(
        F.date_sub("last_date", tolerance_days), F.date_add("last_date", tolerance_days)
    )
    successors = (
        lifespans.select(*lifespan_keys)
        .distinct()
        .withColumn("handover", F.explode(cutover_dates))
        .filter(F.col("handover") > F.col("first_date"))
        .join(candidates, "handover")
        .filter(F.col("heir_last_date") > F.col("last_date"))
        .groupBy(*lifespan_keys)
        .agg(F.sort_array(F.collect_list("heir")).alias("successors"))
    )
    return join_lookup(lifespans, successors, lifespan_keys).withColumn(
        "successors", F.coalesce("successors", F.array())
    )


def weekly_sku_pivot(events: DataFrame, product_ids: Sequence[str]) -> DataFrame:
    """Count events per week (starting Monday), with one lowercase-named column per product ID."""
    week_start = F.date_sub(event_date(), F.weekday(event_date()))
    product_id = F.col("product_id")
    return (
        events.filter(product_id.isin(*product_ids) & F.isnotnull("event_timestamp"))
        .groupBy(week_start.alias("week_start"))
        .agg(*(F.count_if(product_id == sku).alias(sku.lower()) for sku in product_ids))
    )


def sku_history(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Build an SCD Type 2 dimension where each ID is valid until the product's next ID appears."""
    version_window = Window.partitionBy("canonical_id").orderBy(
        "valid_from", "product_id"
    )
    return (
        filter_not_null(events, "product_id", "event_timestamp")
        .groupBy("product_id")
        .agg(F.min("event_timestamp").alias("valid_from"))
        .withColumn("canonical_id", canonical_product(policy))
        .select(
            "product_id",
            "canonical_id",
            F.row_number().over(version_window).alias("version"),
            "valid_from",
            F.lead("valid_from").over(version_window).alias("valid_to"),
        )
        .withColumn("is_current", F.isnull("valid_to"))
    )
