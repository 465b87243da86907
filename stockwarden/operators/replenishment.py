"""Store replenishment demand and stock allocation for the first day of the window."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwarden.functions.logic import (
    decimal_literal,
    null_as_false,
    null_as_zero,
    all_not_null,
)
from stockwarden.operators.network import filter_stores, join_store_ancestors
from stockwarden.operators.ordered import (
    position,
    running_min,
    running_sum,
    scan,
    total,
)
from stockwarden.operators.skew import join_lookup
from stockwarden.policy import DEFAULT_POLICY, Policy
from stockwarden.sources.scratch import materialize
from stockwarden.vocabulary import MOTHER_HUB, REGIONAL_HUB, SHELF_KEYS


def get_stocked_shelves(
    stock: DataFrame,
    nodes: DataFrame,
    products: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return stock of catalogued products at open stores, with product and store attributes."""
    open_stores_df = filter_stores(nodes).filter(
        F.col("operational_since") <= policy.window_start
    )
    store_cols = (
        "node_id",
        "parent_node_id",
        "capacity_units",
        "tier",
        "city",
        "zone_type",
    )
    catalogue_df = products.select(
        "product_id", "category", "reorder_point_units", F.lit(True).alias("catalogued")
    )
    matched_df = (
        join_lookup(stock, catalogue_df, ["product_id"])
        .filter("catalogued")
        .drop("catalogued")
    )
    return matched_df.join(open_stores_df.select(*store_cols), "node_id")


def reorder_needs(
    shelves: DataFrame, products: DataFrame, fill_ratio: float = 0.80
) -> DataFrame:
    """Compute the units needed to bring each shelf below its reorder point up to target stock.

    ``shelves`` is the output of ``get_stocked_shelves``. The target is ``fill_ratio`` of the
    store's capacity, divided equally among all catalogue products.
    """
    catalogue_size = products.agg(F.count("*")).scalar()
    target = F.floor(
        F.try_divide(
            F.col("capacity_units") * decimal_literal(fill_ratio), catalogue_size
        )
    )
    return (
        shelves.filter(F.col("stock") < F.col("reorder_point_units"))
        .select(
            *SHELF_KEYS,
            "stock",
            "reorder_point_units",
            target.cast("bigint").alias("target"),
        )
        .withColumn("need", F.col("target") - F.col("stock"))
        .filter(F.col("need") > 0)
    )


def allocate_replenishment(
    demand: DataFrame, stock: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Allocate hub stock to replenishment requests in store ID order.

    A regional hub may fill a request partially. Requests fall back to the mother hub only once the
    regional hub is out of stock, and the mother hub fills them either in full or not at all.
    """
    hierarchy_df = join_store_ancestors(nodes).filter(
        (F.col("regional_hub_type") == REGIONAL_HUB)
        & (F.col("mother_hub_type") == MOTHER_HUB)
    )
    hubs_df = hierarchy_df.select(
        F.col("darkstore_id").alias("node_id"), "regional_hub_id", "mother_hub_id"
    )
    requests = materialize(
        demand.select(*SHELF_KEYS, "need").join(hubs_df, "node_id", "left")
    )

    regional_keys = ["regional_hub_id", "product_id"]
    queue_df = _with_hub_stock(
        requests.filter(all_not_null(*regional_keys)), stock, regional_keys
    )
    queue_df = scan(
        queue_df, regional_keys, ["node_id"], {"asked": running_sum("need")}
    )
    remaining_stock = F.col("available") - (F.col("asked") - F.col("need"))
    queue_df = materialize(
        queue_df.withColumn("allocated", F.least("need", remaining_stock))
    )

    is_allocated = F.col("allocated") > 0
    regional_allocations_df = queue_df.filter(is_allocated).select(
        *SHELF_KEYS, F.col("regional_hub_id").alias("source_node"), "allocated"
    )
    unallocated_df = queue_df.filter(~is_allocated).select(
        *SHELF_KEYS, "need", "mother_hub_id"
    )
    allocations_df = regional_allocations_df.unionByName(
        _allocate_full_requests(unallocated_df, stock)
    )
    return (
        requests.select(*SHELF_KEYS, "need")
        .join(allocations_df, list(SHELF_KEYS), "left")
        .withColumn("allocated", null_as_zero("allocated"))
    )


def _with_hub_stock(
    requests: DataFrame, stock: DataFrame, join_keys: list[str]
) -> DataFrame:
    hub_stock_df = stock.select(*SHELF_KEYS, "stock").toDF(*join_keys, "available")
    return join_lookup(requests, hub_stock_df, join_keys).withColumn(
        "available", null_as_zero("available")
    )


def _allocate_full_requests(requests: DataFrame, stock: DataFrame) -> DataFrame:
    """Allocate mother hub stock in store ID order, skipping requests that exceed remaining stock.

    A request is small if it is at most half of the available stock. Each iteration allocates small
    requests using a running sum and skips large ones, up to the first large request that fits or
    small one that does not. Either case leaves less than half of the stock, so the iteration count
    is bounded by the stock's bit length, regardless of queue length. This avoids iterating over a
    queue in a single task.
    """
    hub_keys = ["mother_hub_id", "product_id"]
    need = F.col("need")
    available = F.col("available")
    is_small = need <= available - need
    fits_stock = F.col("asked") + F.when(is_small, 0).otherwise(need) <= available
    is_deferred = null_as_false(F.col("last_turn") < F.col("node_id"))
    is_allocated = fits_stock & ~is_deferred
    steps = (
        {"asked": running_sum(F.when(is_small, need))},
        {"last_turn": running_min(F.when(is_small != fits_stock, F.col("node_id")))},
        {"given": total(F.when(is_allocated, need))},
    )
    pending_df = _with_hub_stock(requests, stock, hub_keys).filter(need <= available)
    allocation_dfs = []
    while not allocation_dfs or not pending_df.isEmpty():
        queue_df = materialize(scan(pending_df, hub_keys, ["node_id"], *steps))
        allocation_dfs.append(queue_df.filter(is_allocated))
        deferred_df = queue_df.filter(is_deferred).withColumn(
            "available", available - F.col("given")
        )
        pending_df = deferred_df.filter(need <= available).select(*pending_df.columns)
    return reduce(DataFrame.unionByName, allocation_dfs).select(
        *SHELF_KEYS,
        F.col("mother_hub_id").alias("source_node"),
        F.col("need").alias("allocated"),
    )


def rebalance_laterally(
    shelves: DataFrame,
    reserve_factor: int = 2,
    min_surplus: int = 20,
    transfer_ratio: float = 0.5,
) -> DataFrame:
    """Plan transfers from overstocked to understocked shelves under the same hub.

    ``shelves`` is the output of ``get_stocked_shelves``. Donors and receivers are ranked separately
    by node ID and paired by rank.
    """
    group_keys = ("product_id", "parent_node_id")
    reorder_point = F.col("reorder_point_units")
    is_donor = F.col("is_donor")
    surplus = F.col("stock") - reorder_point.cast("bigint") * reserve_factor
    candidates_df = (
        shelves.filter(F.isnotnull("parent_node_id") & (reorder_point > 0))
        .withColumns(
            {"surplus": surplus, "is_donor": null_as_false(surplus >= min_surplus)}
        )
        .filter(is_donor | (F.col("stock") < reorder_point))
        .select(*group_keys, "node_id", "surplus", is_donor)
    )
    return (
        scan(
            candidates_df, group_keys, ["node_id"], {"turn": position(by=["is_donor"])}
        )
        .groupBy(*group_keys, "turn")
        .agg(
            F.max(F.when(is_donor, F.col("node_id"))).alias("source_node"),
            F.max(F.when(is_donor, F.col("surplus"))).alias("surplus"),
            F.max(F.when(~is_donor, F.col("node_id"))).alias("destination_node"),
        )
        .filter(all_not_null("source_node", "destination_node"))
        .withColumn(
            "units",
            F.floor(F.col("surplus") * decimal_literal(transfer_ratio)).cast("bigint"),
        )
        .select("source_node", *group_keys, "surplus", "units", "destination_node")
    )
