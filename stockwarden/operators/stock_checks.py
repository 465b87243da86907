"""Consistency checks for events that are valid in isolation but conflict with reported stock."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwarden.functions.events import is_type, own_stock_change, row_hash
from stockwarden.functions.logic import (
    null_as_false,
    narrow_to_bigint,
    null_as_zero,
    all_not_null,
)
from stockwarden.functions.parsing import parse_decimal_comma
from stockwarden.operators.bronze import FLAG_COLUMNS
from stockwarden.operators.ingest import (
    CAST_COLUMNS,
    filter_not_null,
    filter_timestamped,
)
from stockwarden.operators.ordered import (
    Measure,
    last_known,
    position,
    previous,
    running_max,
    running_min,
    running_sum,
    scan,
)
from stockwarden.operators.packing import ShufflePacking
from stockwarden.operators.skew import find_hot_keys
from stockwarden.policy import DEFAULT_POLICY, Policy
from stockwarden.sources.scratch import materialize
from stockwarden.vocabulary import DELIVERY, LATERAL, RETURN, SALE, SHELF_KEYS, SNAPSHOT

_EVENT_KEYS = ("event_id", *SHELF_KEYS, "event_timestamp")
_QUANTITIES = ("stock_on_hand", "units_sold", "units_rto", "units_transferred")
_MOVEMENT_ORDER = ("event_timestamp", "event_id", "event_type", *_QUANTITIES)


def is_oversold(margin: int = 0) -> Column:
    """Return whether a sale exceeds stock by more than ``margin``; null if a quantity is null."""
    return is_type(SALE) & (
        F.col("units_sold") > F.col("stock_on_hand").cast("bigint") + margin
    )


def ghost_sales(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return sales that exceed stock on hand, with severity flags and the preceding delivery."""
    sales_stddev = (
        events.filter(is_type(SALE)).agg(F.stddev_samp("units_sold")).scalar()
    )
    is_delivery = is_type(DELIVERY) & all_not_null(*SHELF_KEYS, "event_timestamp")
    delivery = F.when(
        is_delivery, F.struct("event_timestamp", "event_id", "units_transferred")
    )
    relevant_df = events.filter(is_oversold() | is_delivery).select(
        *_EVENT_KEYS,
        "event_type",
        "units_sold",
        "stock_on_hand",
        delivery.alias("delivery"),
    )
    deliveries_first_order = ["event_timestamp", is_type(SALE)]
    windowed_df = scan(
        relevant_df,
        SHELF_KEYS,
        deliveries_first_order,
        {"latest": running_max("delivery")},
    )

    latest_delivery = F.when(F.isnotnull("event_timestamp"), F.col("latest"))
    excess = F.try_subtract("units_sold", "stock_on_hand")
    return windowed_df.filter(is_type(SALE)).select(
        *_EVENT_KEYS,
        "units_sold",
        "stock_on_hand",
        excess.alias("excess"),
        is_oversold(policy.ghost_margin).alias("extreme"),
        null_as_false(excess > policy.outlier_deviations * sales_stddev).alias(
            "beyond_three_sd"
        ),
        latest_delivery["event_id"].alias("inbound_event_id"),
        latest_delivery["event_timestamp"].alias("inbound_timestamp"),
        latest_delivery["units_transferred"].alias("inbound_units"),
    )


def return_balance_breaks(events: DataFrame) -> DataFrame:
    """Find return events where the shelf's stock increased by less than the returned quantity."""
    order_cols = (
        "event_timestamp",
        "event_id",
        "stock_on_hand",
        "event_type",
        "units_rto",
    )
    shelf_df = events.filter(all_not_null(*SHELF_KEYS)).select(*SHELF_KEYS, *order_cols)
    valid_df = filter_not_null(shelf_df, "event_timestamp", "stock_on_hand")
    hot = find_hot_keys(shelf_df, SHELF_KEYS)
    windowed_df = scan(
        valid_df,
        SHELF_KEYS,
        order_cols,
        {"stock_before": previous("stock_on_hand")},
        hot=hot,
    )
    missing_units = (
        F.col("stock_before").cast("bigint")
        + F.col("units_rto")
        - F.col("stock_on_hand")
    )
    return windowed_df.filter(is_type(RETURN) & (missing_units > 0)).select(
        *_EVENT_KEYS,
        "units_rto",
        "stock_before",
        "stock_on_hand",
        missing_units.alias("missing_units"),
    )


def _is_stock_movement() -> Column:
    return is_type(SALE, RETURN, DELIVERY, LATERAL) & all_not_null(
        "event_type", *SHELF_KEYS
    )


def _with_expected_stock(
    movements: DataFrame,
    tiebreak_cols: Sequence[str] = (),
    stored: bool = False,
    **extra_measures: Measure,
) -> DataFrame:
    """Add the latest delivery ID, the expected stock and a flag for sales that report less.

    Any ``extra_measures`` are computed with the same ordering and in the same shuffle.
    """
    # Each delivery resets the offset between the cumulative stock change and the reported stock.
    offset = F.col("stock_on_hand") - F.col("flow")
    baseline = F.when(is_type(DELIVERY), F.struct("event_id", offset.alias("offset")))
    windowed_df = scan(
        filter_timestamped(movements),
        SHELF_KEYS,
        (*_MOVEMENT_ORDER, *tiebreak_cols),
        {"flow": running_sum(own_stock_change()), **extra_measures},
        {"anchor": last_known(baseline)},
        hot=find_hot_keys(movements, SHELF_KEYS),
        stored=stored,
    )
    expected_stock = F.col("anchor.offset") + F.col("flow")
    return windowed_df.select(
        *movements.columns,
        *extra_measures,
        F.col("anchor.event_id").alias("transfer_event_id"),
        narrow_to_bigint(expected_stock).alias("expected_stock"),
        null_as_false(is_type(SALE) & (F.col("stock_on_hand") < expected_stock)).alias(
            "out_of_order"
        ),
    )


def out_of_order_events(events: DataFrame) -> DataFrame:
    """Return sales reporting less stock than expected from the last delivery and later movements.

    This indicates swapped timestamps or missing events.
    """
    flagged_df = _with_expected_stock(
        events.filter(_is_stock_movement()).select(*SHELF_KEYS, *_MOVEMENT_ORDER)
    )
    output_cols = (*_EVENT_KEYS, "stock_on_hand", "transfer_event_id", "expected_stock")
    return flagged_df.filter("out_of_order").select(*output_cols)


def mark_out_of_order(events: DataFrame) -> DataFrame:
    """Return all events, setting ``out_of_order`` on sales found by ``out_of_order_events``.

    Movements after a delivery also get its ``transfer_event_id`` and their ``expected_stock``.
    """
    is_movement = _is_stock_movement() & all_not_null("event_timestamp")
    materialized_df = materialize(
        events.withColumn("_moves", is_movement), partition_by=["_moves"]
    )
    passthrough_df = materialized_df.filter("NOT _moves").withColumn(
        "out_of_order", F.lit(False)
    )
    flagged_df = _with_expected_stock(materialized_df.filter("_moves"))
    return flagged_df.unionByName(passthrough_df, allowMissingColumns=True).drop(
        "_moves"
    )


def sequence_silver(silver: DataFrame) -> DataFrame:
    """Add ``event_seq`` to stored silver rows and update ``flag_out_of_order`` and its roll-ups.

    ``event_seq`` numbers each shelf's events by corrected timestamp. Rows with a null shelf key or
    timestamp bypass the shuffle and are neither numbered nor flagged as out of order.
    """
    has_shelf_and_timestamp = all_not_null(*SHELF_KEYS, "event_timestamp")
    remaining_cols = [
        name for name in CAST_COLUMNS if name not in (*SHELF_KEYS, *_MOVEMENT_ORDER)
    ]
    tiebreak_cols = ["flag_count", *remaining_cols]
    hash_packing = ShufflePacking({"row_hash": row_hash("event_timestamp_raw")})
    default_exprs = {
        "event_timestamp_raw": F.col("event_timestamp"),
        "processing_lag_hours": parse_decimal_comma(F.col("processing_lag_hours_raw")),
    }
    value_packing = ShufflePacking(default_exprs, FLAG_COLUMNS)
    packed_df = value_packing.pack(
        hash_packing.pack(silver.filter(has_shelf_and_timestamp))
    )
    windowed_df = _with_expected_stock(
        packed_df, tiebreak_cols, stored=True, event_seq=position()
    )
    unpacked_df = hash_packing.unpack(value_packing.unpack(windowed_df))
    is_out_of_order = F.col("out_of_order")
    flag_count = F.col("flag_count") + is_out_of_order.cast("int")
    flag_updates = {
        "flag_out_of_order": is_out_of_order,
        "flag_count": flag_count,
        "any_flag": flag_count > 0,
    }
    sequenced_df = unpacked_df.withColumns(flag_updates).select(
        *silver.columns, "event_seq"
    )
    return sequenced_df.unionByName(
        silver.filter(~has_shelf_and_timestamp), allowMissingColumns=True
    )


def phantom_replenishment(events: DataFrame) -> DataFrame:
    """Return deliveries that are not reflected in the store's next stock snapshot.

    Snapshots total all of a store's products, so a delivery is reported when the store's shortfall
    between the surrounding snapshots is at least the delivered quantity.
    """
    snapshot_stock = F.col("counted")
    flow = F.col("flow")
    is_snapshot = snapshot_stock.isNotNull()
    # Snapshots sort after movements with the same timestamp. Tied snapshots use the highest count.
    opening_snapshot = F.when(is_snapshot, F.struct(snapshot_stock, flow))
    stock_desc_key = (-snapshot_stock.cast("bigint")).alias("rank")
    closing_snapshot = F.when(
        is_snapshot, F.struct("event_timestamp", stock_desc_key, snapshot_stock, flow)
    )
    movements = _build_node_movements(events)
    windowed_df = scan(
        filter_timestamped(movements),
        ["node_id"],
        ["event_timestamp", is_snapshot, snapshot_stock],
        {"flow": running_sum("change")},
        {
            "before": last_known(opening_snapshot),
            "after": running_min(closing_snapshot, backwards=True),
        },
        hot=find_hot_keys(movements, ["node_id"]),
    )
    net_flow = F.col("after.flow") - F.col("before.flow")
    shortfall = F.col("before.counted") + net_flow - F.col("after.counted")
    return windowed_df.filter(shortfall >= F.col("delivery.units_transferred")).select(
        "delivery.event_id",
        "node_id",
        "delivery.product_id",
        "event_timestamp",
        "delivery.units_transferred",
        F.col("after.event_timestamp").alias("count_timestamp"),
        F.col("before.counted").alias("count_before"),
        F.col("after.counted").alias("count_after"),
        narrow_to_bigint(net_flow).alias("net_flow"),
        narrow_to_bigint(shortfall).alias("shortfall"),
    )


def _build_node_movements(events: DataFrame) -> DataFrame:
    """Return stock changes and snapshots per node, adding an inbound row per lateral transfer."""
    is_delivery = is_type(DELIVERY) & (F.col("units_transferred") > 0)
    delivery = F.when(
        is_delivery, F.struct("event_id", "product_id", "units_transferred")
    )
    node_events_df = events.select(
        "node_id",
        "event_timestamp",
        own_stock_change().alias("change"),
        F.when(is_type(SNAPSHOT), F.col("stock_on_hand")).alias("counted"),
        delivery.alias("delivery"),
    )
    inbound_df = events.filter(is_type(LATERAL)).select(
        F.col("destination_node").alias("node_id"),
        "event_timestamp",
        null_as_zero("units_transferred").alias("change"),
    )
    return node_events_df.unionByName(inbound_df, allowMissingColumns=True).filter(
        all_not_null("node_id")
    )
