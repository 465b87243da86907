"""Compute book stock from opening stock and movements, independent of scanner-reported stock."""

from __future__ import annotations

from datetime import time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwarden.functions.clock import clock_time, event_date, midnight
from stockwarden.functions.events import canonical_product, is_type
from stockwarden.functions.logic import (
    null_as_false,
    narrow_to_bigint,
    null_as_zero,
    all_not_null,
    sort_prefix,
    widen_to_decimal,
)
from stockwarden.operators.flags import flag_lateral_orphan
from stockwarden.operators.ingest import filter_not_null
from stockwarden.operators.network import build_active_node_days
from stockwarden.operators.ordered import running_sum, scan
from stockwarden.operators.skew import find_hot_keys, join_lookup
from stockwarden.policy import DEFAULT_POLICY, Policy
from stockwarden.sources.scratch import materialize
from stockwarden.vocabulary import (
    STOCK_COUNT_TIMES,
    DELIVERY,
    LATERAL,
    RETURN,
    SALE,
    SHELF_KEYS,
    STORE,
)


def build_stock_legs(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return one row per ledger leg: a shelf's signed ``stock_change``, widened to decimal.

    A transfer has two legs that net to zero. Orphan transfers are excluded because they would
    inflate total stock.
    """

    def build_leg(node_col: str, units_col: str, sign: int) -> Column:
        change = (
            widen_to_decimal(units_col) if sign > 0 else -widen_to_decimal(units_col)
        )
        return F.struct(F.col(node_col).alias("node_id"), change.alias("stock_change"))

    is_transfer = is_type(DELIVERY, LATERAL) & ~null_as_false(
        flag_lateral_orphan(policy)
    )
    outbound_leg = build_leg("source_node", "units_transferred", -1)
    inbound_leg = build_leg("destination_node", "units_transferred", +1)
    legs = (
        F.when(is_type(SALE), F.array(build_leg("node_id", "units_sold", -1)))
        .when(is_type(RETURN), F.array(build_leg("node_id", "units_rto", +1)))
        .when(is_transfer, F.array(outbound_leg, inbound_leg))
    )
    product = canonical_product(policy).alias("product_id")
    return (
        filter_not_null(events, "product_id", "event_timestamp")
        .select(product, "event_id", "event_timestamp", F.inline(legs))
        .filter(all_not_null("node_id", "stock_change"))
    )


def _get_leg_shelf_keys(events: DataFrame, policy: Policy) -> DataFrame:
    """Return the shelf key of each leg without parsing timestamps or quantities."""
    transfer_nodes = F.when(
        is_type(DELIVERY, LATERAL), F.array("source_node", "destination_node")
    )
    nodes = F.explode(transfer_nodes.when(is_type(SALE, RETURN), F.array("node_id")))
    return events.select(nodes, canonical_product(policy)).toDF(*SHELF_KEYS)


def _with_opening_stock(legs: DataFrame, opening_stock: DataFrame) -> DataFrame:
    """Union in opening stock as legs with a null timestamp, to avoid joining it to every leg."""
    opening_legs = opening_stock.select(
        *SHELF_KEYS, F.col("stock").alias("stock_change")
    )
    return legs.unionByName(opening_legs, allowMissingColumns=True)


def stock_ledger(
    events: DataFrame, opening_stock: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each leg with its chronological sequence number and running ``balance`` per shelf."""
    is_movement = F.isnotnull("event_timestamp")
    ledger = scan(
        _with_opening_stock(build_stock_legs(events, policy), opening_stock),
        SHELF_KEYS,
        [is_movement, "event_timestamp", "event_id", "stock_change"],
        {
            "leg_seq": running_sum(is_movement.cast("int")),
            "balance": running_sum("stock_change"),
        },
        hot=find_hot_keys(_get_leg_shelf_keys(events, policy), SHELF_KEYS),
    )
    amount_cols = (
        narrow_to_bigint(name).alias(name) for name in ("stock_change", "balance")
    )
    output_cols = (*SHELF_KEYS, "leg_seq", "event_id", "event_timestamp")
    return ledger.filter(is_movement).select(*output_cols, *amount_cols)


def _parse_time_of_day(clock: str) -> timedelta:
    parsed = time.fromisoformat(clock)
    return timedelta(hours=parsed.hour, minutes=parsed.minute)


def scheduled_snapshots(
    events: DataFrame,
    opening_stock: DataFrame,
    nodes: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute each node's book stock across all products at every scheduled stock count.

    Legs are pre-aggregated into the next count slot of any node type, so the running total
    processes only a few rows per node and day regardless of event volume.
    """
    offsets = {
        node_type: list(map(_parse_time_of_day, times))
        for node_type, times in STOCK_COUNT_TIMES.items()
    }
    slots = sorted(
        {offset for type_offsets in offsets.values() for offset in type_offsets}
    )
    next_slot = F.coalesce(
        *(F.when(F.col("clock") <= slot, slot) for slot in slots),
        F.lit(slots[0] + timedelta(days=1)),
    )
    # Opening stock (null timestamp) and all legs before the window are booked at the window start.
    booked_at = F.greatest(
        midnight("event_timestamp") + next_slot, midnight(policy.window_start)
    )
    legs = build_stock_legs(events, policy).filter(event_date() <= policy.window_end)
    changes = (
        _with_opening_stock(legs, opening_stock)
        .withColumn("clock", clock_time("event_timestamp"))
        .groupBy("node_id", booked_at.alias("snapshot_time"))
        .agg(F.sum("stock_change").alias("change"))
    )

    node_offsets = F.coalesce(
        *(
            F.when(F.col("node_type") == node_type, F.lit(type_offsets))
            for node_type, type_offsets in offsets.items()
        ),
        F.lit(offsets[STORE]),
    )
    schedule = (
        build_active_node_days(nodes, policy)
        .withColumn("offset", F.explode(node_offsets))
        .select(
            "node_id",
            (midnight("business_date") + F.col("offset")).alias("snapshot_time"),
        )
    )
    running_total = F.sum("change").over(
        Window.partitionBy("node_id").orderBy("snapshot_time")
    )
    return (
        schedule.unionByName(changes, allowMissingColumns=True)
        .withColumn("total_stock", narrow_to_bigint(null_as_zero(running_total)))
        .filter(F.isnull("change"))
        .drop("change")
    )


def get_latest_stock_reports(
    events: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the latest reported stock for each shelf. This operation is idempotent."""
    report = F.struct("event_timestamp", "event_id", "stock_on_hand")
    return (
        filter_not_null(events, *SHELF_KEYS, "event_timestamp", "stock_on_hand")
        .withColumn("product_id", canonical_product(policy))
        .groupBy(sort_prefix(*SHELF_KEYS), *SHELF_KEYS)
        .agg(F.max(report).alias("latest"))
        .select(
            *SHELF_KEYS,
            "latest.event_id",
            "latest.event_timestamp",
            "latest.stock_on_hand",
        )
    )


def stock_divergence(
    events: DataFrame, opening_stock: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute phantom inventory: book stock minus reported stock as of each shelf's latest report."""
    reports = materialize(
        get_latest_stock_reports(events, policy).select(
            *SHELF_KEYS,
            F.col("event_timestamp").alias("reported_at"),
            F.col("stock_on_hand").alias("reported_stock"),
        )
    )
    legs = join_lookup(
        build_stock_legs(events, policy), reports.drop("reported_stock"), SHELF_KEYS
    )
    as_of_legs = legs.filter(F.col("event_timestamp") <= F.col("reported_at"))
    book_stock = (
        _with_opening_stock(as_of_legs, opening_stock)
        .groupBy(*SHELF_KEYS)
        .agg(F.sum("stock_change").alias("book"))
    )
    return reports.join(book_stock, list(SHELF_KEYS), "left").select(
        *reports.columns,
        narrow_to_bigint(null_as_zero("book")).alias("book_stock"),
        narrow_to_bigint(null_as_zero("book") - F.col("reported_stock")).alias(
            "divergence"
        ),
    )
