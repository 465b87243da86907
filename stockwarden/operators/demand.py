"""Calendar-based demand forecasts, sales aggregates and demand anomaly detection."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwarden import vocabulary
from stockwarden.functions.clock import date_range, event_date
from stockwarden.functions.events import canonical_product, is_type
from stockwarden.functions.logic import (
    decode,
    decimal_literal,
    null_as_false,
    narrow_to_bigint,
    null_as_zero,
    all_not_null,
    widen_to_decimal,
)
from stockwarden.operators.ingest import filter_timestamped
from stockwarden.operators.network import build_active_node_days, filter_stores
from stockwarden.operators.skew import join_lookup
from stockwarden.policy import DEFAULT_POLICY, Policy
from stockwarden.sources.scratch import materialize
from stockwarden.vocabulary import RETURN, SALE, SHELF_KEYS


def explode_calendar(calendar: DataFrame) -> DataFrame:
    """Explode each calendar rule to one row per ``business_date`` that it covers."""
    rule_dates = date_range(F.col("start_date"), F.coalesce("end_date", "start_date"))
    return calendar.withColumn("business_date", F.explode(rule_dates))


def with_multiplier(
    df: DataFrame, calendar: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add the largest ``multiplier`` among the matching calendar rules, with a minimum of 1.

    ``df`` must have a ``business_date`` within the window, a ``category`` and the store's tier,
    city and zone type. Rules are collected per date and category, so overlapping rules cannot
    cause join fan-out.
    """
    join_keys = ["business_date", "category"]
    multiplier = F.col("multiplier")
    rules = (
        explode_calendar(calendar.filter((multiplier > 1) & (multiplier < math.inf)))
        .filter(F.col("business_date").between(policy.window_start, policy.window_end))
        .withColumn("category", F.explode("categories"))
        .groupBy(*join_keys)
        .agg(
            F.collect_list(F.struct("scope", "cities", "zone_type", multiplier)).alias(
                "rules"
            )
        )
    )

    def get_applicable_multiplier(rule: Column) -> Column:
        tier_mismatch = (rule["scope"] == "metropolitan") & (
            F.col("tier") != "metropolitan"
        )
        has_city_filter = rule["scope"].isNotNull() & rule["cities"].isNotNull()
        city_mismatch = has_city_filter & ~null_as_false(
            F.array_contains(rule["cities"], F.col("city"))
        )
        zone_mismatch = rule["zone_type"] != F.col("zone_type")
        return F.when(
            ~null_as_false(tier_mismatch | city_mismatch | zone_mismatch),
            rule["multiplier"],
        )

    max_multiplier = F.coalesce(
        F.array_max(F.transform("rules", get_applicable_multiplier)), F.lit(1.0)
    )
    return (
        join_lookup(df, rules, join_keys)
        .withColumn("multiplier", max_multiplier)
        .drop("rules")
    )


def demand_multipliers(
    nodes: DataFrame,
    products: DataFrame,
    calendar: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the demand multiplier for each open store, day and product category."""
    categories = products.agg(F.collect_set("category")).scalar()
    store_days = build_active_node_days(filter_stores(nodes), policy).withColumn(
        "categories", categories
    )
    multipliers = with_multiplier(
        store_days.withColumn("category", F.explode("categories")), calendar, policy
    )
    return multipliers.select("node_id", "business_date", "category", "multiplier")


def expected_demand(
    shelves: DataFrame, calendar: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute first-day demand for each shelf from ``get_stocked_shelves``, capped at its stock.

    Uses decimal arithmetic because flooring a double would occasionally lose a unit.
    """
    turnover = decode(
        "category", vocabulary.TURNOVER_BY_CATEGORY, vocabulary.DEFAULT_TURNOVER
    )
    scale = decode(
        "tier", vocabulary.DEMAND_SCALE_BY_TIER, vocabulary.DEFAULT_DEMAND_SCALE
    )
    base_demand = (
        F.col("capacity_units")
        * turnover.cast("decimal(7,6)")
        * scale.cast("decimal(7,6)")
    )
    uplifted_demand = F.floor(
        F.col("base_demand") * F.col("multiplier").try_cast("decimal(26,6)")
    )
    # A multiplier that overflows the decimal is cast to null, so demand falls back to the stock.
    demand = F.greatest(F.least(uplifted_demand, "stock"), F.lit(0)).cast("bigint")
    first_day = shelves.withColumn("business_date", F.lit(policy.window_start))
    return (
        with_multiplier(first_day, calendar, policy)
        .withColumn(
            "base_demand", F.greatest(F.floor(base_demand).cast("bigint"), F.lit(1))
        )
        .select(
            *SHELF_KEYS, "stock", "base_demand", "multiplier", demand.alias("demand")
        )
    )


def classify_day(date_column: str) -> Column:
    """Label a date ``weekend``, else ``month_start`` (days 1-3, post-payday), else ``ordinary``."""
    return (
        F.when(F.weekday(date_column) >= 5, "weekend")
        .when(F.dayofmonth(date_column) <= 3, "month_start")
        .otherwise("ordinary")
    )


def calendar_uplift(
    events: DataFrame, weekend_uplift: float = 1.3, month_start_uplift: float = 1.4
) -> DataFrame:
    """Aggregate daily sales per shelf and apply a planning uplift based on ``classify_day``."""
    uplifts = {
        "weekend": decimal_literal(weekend_uplift),
        "month_start": decimal_literal(month_start_uplift),
    }
    factor = decode(classify_day("sale_date"), uplifts, decimal_literal(1.0))
    return (
        events.filter(is_type(SALE) & F.isnotnull("product_id"))
        .groupBy(*SHELF_KEYS, event_date().alias("sale_date"))
        .agg(
            narrow_to_bigint(F.sum(widen_to_decimal("units_sold"))).alias("base_units")
        )
        .withColumn("factor", factor.cast("double"))
        .withColumn("uplifted_units", narrow_to_bigint(F.col("base_units") * factor))
    )


def return_rates(
    events: DataFrame, products: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute returns per sale for each product category, alongside the planned rate."""
    per_product = events.groupBy(canonical_product(policy).alias("product_id")).agg(
        F.count_if(is_type(SALE)).alias("sales"),
        F.count_if(is_type(RETURN)).alias("returns"),
    )
    return (
        products.filter(F.isnotnull("category"))
        .join(per_product, "product_id", "left")
        .groupBy("category")
        .agg(
            null_as_zero(F.sum("sales")).alias("sales_events"),
            null_as_zero(F.sum("returns")).alias("return_events"),
        )
        .withColumn("return_rate", F.try_divide("return_events", "sales_events"))
        .withColumn("planned_rate", decode("category", vocabulary.PLANNED_RETURN_RATE))
    )


def count_daily_sales(events: DataFrame, *group_keys: str) -> DataFrame:
    """Count ``sales`` per ``event_date``, optionally grouped by ``group_keys``."""
    return (
        filter_timestamped(events.filter(is_type(SALE)))
        .groupBy(*group_keys, event_date().alias("event_date"))
        .agg(F.count("*").alias("sales"))
    )


def get_spike_dates(calendar: DataFrame) -> DataFrame:
    """Return the distinct dates on which the calendar predicts a demand spike."""
    return (
        explode_calendar(calendar)
        .select(F.col("business_date").alias("spike_date"))
        .distinct()
    )


def masked_spike_days(
    daily_sales: DataFrame, spike_dates: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare sales on each spike date with the month's daily mean.

    ``daily_sales`` is the output of ``count_daily_sales`` without group keys. A spike date with
    sales far below the mean is flagged as ``masked``, indicating a throttled feed. The mean
    includes spike days and excludes days without sales.
    """
    days = spike_dates.withColumn("is_spike", F.lit(True)).join(
        daily_sales.withColumnRenamed("event_date", "spike_date"), "spike_date", "full"
    )
    month_window = Window.partitionBy(F.trunc("spike_date", "month"))
    month_sales = F.sum("sales").over(month_window)
    month_days = F.count("sales").over(month_window)
    is_masked = null_as_zero("sales") * month_days < month_sales * decimal_literal(
        policy.masked_share
    )
    flagged_days = days.select(
        "is_spike",
        "spike_date",
        null_as_zero("sales").alias("fulfillments"),
        F.try_divide(month_sales, month_days).alias("month_mean"),
        null_as_false(is_masked).alias("masked"),
    )
    return flagged_days.filter("is_spike").drop("is_spike")


def peer_demand_divergence(
    events: DataFrame, nodes: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find days when a store's sales fell while total sales at its hub's other stores rose.

    Each daily count is also emitted as the next day's previous value, so days without sales need
    no input rows. Peer sales are the hub total minus the store's sales, which avoids a pairwise
    join of stores.
    """
    day = F.col("event_date")
    sales = F.col("sales")
    zero = F.lit(0).cast("bigint")
    stacked_sales = F.stack(F.lit(2), day, sales, zero, F.date_add(day, 1), zero, sales)
    store_hubs = (
        filter_stores(nodes)
        .select("node_id", "parent_node_id")
        .filter(all_not_null("parent_node_id"))
    )
    per_store = materialize(
        count_daily_sales(events, "node_id")
        .join(store_hubs, "node_id")
        .select(*store_hubs.columns, stacked_sales.alias("event_date", "now", "before"))
        .filter(day.between(policy.window_start + timedelta(days=1), policy.window_end))
        .groupBy("node_id", "event_date", "parent_node_id")
        .agg(
            F.sum("now").alias("store_sales"),
            F.sum("before").alias("previous_store_sales"),
        )
    )
    store_sales = F.col("store_sales")
    previous_store_sales = F.col("previous_store_sales")
    hub_day_keys = ["parent_node_id", "event_date"]
    per_hub = per_store.groupBy(*hub_day_keys).agg(
        F.sum(store_sales).alias("hub"), F.sum(previous_store_sales).alias("hub_before")
    )
    return (
        join_lookup(
            per_store.filter(store_sales < previous_store_sales), per_hub, hub_day_keys
        )
        .select(
            *per_store.columns,
            (F.col("hub") - store_sales).alias("peer_sales"),
            (F.col("hub_before") - previous_store_sales).alias("previous_peer_sales"),
        )
        .filter(F.col("peer_sales") > F.col("previous_peer_sales"))
    )


def roll_up_daily_sales(silver: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Aggregate valid daily sales and returns for each store, regional hub and mother hub.

    Rows with quarantined timestamps or mistyped quantities are excluded, and events are
    deduplicated.
    """
    is_valid = (
        ~F.col("ts_quarantined")
        & ~F.col("flag_fat_finger")
        & all_not_null("event_timestamp")
    )
    per_store = (
        silver.filter(is_type(SALE, RETURN) & is_valid)
        .select(
            "event_id",
            "event_type",
            *SHELF_KEYS,
            "event_timestamp",
            "units_sold",
            "units_rto",
        )
        .distinct()
        .groupBy(
            F.col("node_id").alias("darkstore_id"), event_date().alias("event_date")
        )
        .agg(
            F.count_if(is_type(SALE)).alias("sales_events"),
            F.sum(F.when(is_type(SALE), widen_to_decimal("units_sold"))).alias(
                "units_sold"
            ),
            F.count_if(is_type(RETURN)).alias("return_events"),
            F.sum(F.when(is_type(RETURN), F.col("units_rto"))).alias("units_rto"),
        )
    )
    metrics = per_store.columns[2:]
    levels = [F.col(f"{level}_id").alias(level) for level in vocabulary.NODE_TYPES]
    return (
        per_store.join(hierarchy, "darkstore_id")
        .unpivot(["event_date", *metrics], levels, "level", "node_id")
        .groupBy("level", "node_id", "event_date")
        .agg(
            *(
                narrow_to_bigint(null_as_zero(F.sum(metric))).alias(metric)
                for metric in metrics
            )
        )
    )
