"""Match hub deliveries to dispatches and sales, and detect unit-of-measure mismatches."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwarden.functions.clock import clock_time, event_date
from stockwarden.functions.events import canonical_product, is_type
from stockwarden.functions.logic import all_not_null
from stockwarden.operators.ingest import filter_timestamped
from stockwarden.operators.ordered import running_min, scan
from stockwarden.operators.skew import find_hot_keys, join_lookup
from stockwarden.policy import DEFAULT_POLICY, Policy
from stockwarden.sources.scratch import materialize
from stockwarden.vocabulary import DELIVERY, SALE, SHELF_KEYS

# Hubs dispatch to stores between these times of day, both inclusive.
DISPATCH_WINDOW = (timedelta(hours=3), timedelta(hours=6))

# Time bucket size for pairing, in band widths. Each bucket also reads one band width of sales
# from the adjacent buckets.
_BANDS_PER_STRETCH = 8


def unmatched_transfers(
    events: DataFrame, dispatches: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return receipts with no dispatch from the source hub in that day's dispatch window.

    A dispatch with a null destination matches any store. Quantities are not compared.
    """
    output_cols = (
        "event_id",
        "node_id",
        "source_node",
        "product_id",
        "event_timestamp",
    )
    join_keys = ["source_node", "product", "day"]
    product = canonical_product(policy).alias("product")
    receipts = events.filter(
        is_type(DELIVERY) & all_not_null("source_node", "product_id", "event_timestamp")
    ).select(*output_cols, "units_transferred", product, event_date().alias("day"))
    dispatched = dispatches.filter(
        clock_time("dispatched_at").between(*DISPATCH_WINDOW)
    ).select(
        "source_node",
        product,
        F.col("dispatched_at").cast("date").alias("day"),
        F.col("destination_node").alias("node_id"),
    )
    candidates = materialize(
        _skew_safe_anti_join(receipts, dispatched, [*join_keys, "node_id"])
    )
    unmatched = _skew_safe_anti_join(
        candidates, dispatched.filter(F.isnull("node_id")), join_keys
    )
    return unmatched.select(*output_cols, "units_transferred")


def _skew_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame:
    """Left anti join on ``keys``, tolerating hot keys on either side."""
    right_keys = right.select(*keys).distinct().withColumn("_matched", F.lit(True))
    return (
        join_lookup(left, right_keys, keys)
        .filter(F.isnull("_matched"))
        .drop("_matched")
    )


def pair_transfers_with_sales(
    events: DataFrame, within_days: int = 1, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Pair each delivery with the earliest-arriving sale of the same node and product.

    The sale must fall in a band of ``within_days`` either side of the delivery. A band join would
    generate every candidate pair first. Instead, time is split into blocks one band wide, so each
    band is the tail of one block plus the head of the next. Two running minima, reset at each
    block, find the best sale in both parts in linear time (van Herk's sliding minimum).

    To avoid skew, the events of each node and product are partitioned into time buckets. A sale
    within range of the next or previous bucket is replicated into that bucket too.
    """
    tolerance = timedelta(days=within_days)
    ts = F.col("event_timestamp")
    is_sale = F.isnotnull("sale")
    shelf_keys = ("node_id", "product")
    keys = (*shelf_keys, "stretch")
    no_id = F.isnull("event_id").alias("no_id")
    movements = events.filter(is_type(DELIVERY, SALE) & all_not_null(*SHELF_KEYS))
    movements = movements.withColumn("product", canonical_product(policy))
    df = filter_timestamped(movements).select(
        *SHELF_KEYS,
        "product",
        ts,
        F.when(is_type(DELIVERY), F.col("event_id")).alias("transfer_event_id"),
        F.when(is_type(SALE), F.struct("arrived_at", ts, no_id, "event_id")).alias(
            "sale"
        ),
    )
    day = F.unix_date(event_date())
    band_days = 2 * within_days
    block = F.floor(day / band_days)
    margin = F.when(is_sale, within_days).otherwise(0)
    bounds = (
        F.floor(d / (_BANDS_PER_STRETCH * band_days))
        for d in (day - margin, day + margin)
    )
    df = df.withColumn("stretch", F.explode(F.sequence(*bounds)))

    def sale_sort_key(block_rank: Column) -> Column:
        return F.when(is_sale, F.struct(block_rank.alias("block"), "sale"))

    def get_sale_in_band(col_name: str) -> Column:
        sale = F.col(col_name)["sale"]
        return F.when(
            sale["event_timestamp"].between(ts - tolerance, ts + tolerance), sale
        )

    # A bucket can only be hot if its (node, product) key is, and sampling those keys avoids
    # parsing timestamps.
    hot_keys = find_hot_keys(df, keys) if find_hot_keys(movements, shelf_keys) else []
    band_end_order = [F.when(is_sale, ts).otherwise(ts + tolerance), ~is_sale]
    df = scan(
        df,
        keys,
        band_end_order,
        {"head": running_min(sale_sort_key(-block))},
        hot=hot_keys,
    )
    band_start_order = [F.when(is_sale, ts).otherwise(ts - tolerance), is_sale]
    tail_min = running_min(sale_sort_key(block), backwards=True)
    df = scan(df, keys, band_start_order, {"tail": tail_min}, hot=hot_keys)

    return (
        df.filter(~is_sale)
        .withColumn("best", F.least(get_sale_in_band("head"), get_sale_in_band("tail")))
        .filter(F.isnotnull("best"))
        .select(
            "transfer_event_id",
            *SHELF_KEYS,
            ts.alias("transfer_timestamp"),
            F.col("best.event_id").alias("sale_event_id"),
            F.col("best.event_timestamp").alias("sale_timestamp"),
        )
    )


def case_multiple_transfers(
    events: DataFrame, products: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count whole-case deliveries per product and add the supplier's overall whole-case share."""
    units = F.col("units_transferred")
    per_product = (
        events.filter(is_type(DELIVERY) & (units > 0))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("transfers"),
            F.count_if(units % policy.case_size == 0).alias("case_multiples"),
            F.avg(units).alias("mean_units"),
        )
    )
    supplier_window = Window.partitionBy("supplier_id")
    share = F.sum("case_multiples").over(supplier_window) / F.sum("transfers").over(
        supplier_window
    )
    return (
        products.filter(F.isnotnull("supplier_id"))
        .select("product_id", "supplier_id", "reorder_point_units")
        .join(per_product, "product_id")
        .withColumn("supplier_case_share", share)
    )
