"""Inject phantom deliveries (logged but never received) into a log with unique event ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwarden.faults.sampling import FixedSizeSample
from stockwarden.functions.events import is_type
from stockwarden.functions.logic import null_as_false, null_as_zero, all_not_null
from stockwarden.operators.ordered import running_min, scan
from stockwarden.operators.stock_checks import phantom_replenishment
from stockwarden.sources.scratch import materialize
from stockwarden.vocabulary import DELIVERY, SHELF_KEYS, SNAPSHOT

_DELIVERY_COLUMNS = ("event_id", *SHELF_KEYS, "event_timestamp", "units_transferred")


def _match_deliveries_to_snapshots(events: DataFrame) -> DataFrame:
    """Match each delivery to its store's next stock snapshot, dropping unmatched deliveries."""
    is_delivery = is_type(DELIVERY) & (F.col("units_transferred") > 0)
    is_snapshot = is_type(SNAPSHOT) & all_not_null("stock_on_hand")
    stock_events = events.filter(
        (is_delivery | is_snapshot) & all_not_null("node_id", "event_timestamp")
    )
    # On equal timestamps, snapshots sort after deliveries and the highest stock value is used.
    stock_desc = (-F.col("stock_on_hand").cast("bigint")).alias("rank")
    snapshot = F.when(
        is_snapshot, F.struct("event_timestamp", stock_desc, "stock_on_hand")
    )
    with_next_snapshot = scan(
        stock_events.select(*_DELIVERY_COLUMNS, "event_type", "stock_on_hand"),
        ["node_id"],
        ["event_timestamp", is_snapshot],
        {"next": running_min(snapshot, backwards=True)},
    )
    return with_next_snapshot.filter(is_delivery & all_not_null("next")).select(
        *_DELIVERY_COLUMNS,
        F.col("next.event_timestamp").alias("count_timestamp"),
        F.col("next.stock_on_hand").alias("count_clean"),
    )


def sample_phantoms(events: DataFrame, num_phantoms: int, seed: int) -> DataFrame:
    """Return deliveries followed by a snapshot, marking ``num_phantoms`` as ``injected``."""
    deliveries = materialize(_match_deliveries_to_snapshots(events))
    is_sampled = FixedSizeSample(num_phantoms).chosen(
        deliveries, F.col("event_id"), (seed, "phantom")
    )
    return deliveries.withColumn("injected", is_sampled)


def _with_lost_units(
    df: DataFrame, timestamp_col: str, deliveries: DataFrame
) -> DataFrame:
    """Add ``lost``, the units missing from the store's snapshot at each row's ``timestamp_col``."""
    losses = (
        deliveries.filter("injected")
        .groupBy("node_id", F.col("count_timestamp").alias(timestamp_col))
        .agg(F.sum("units_transferred").alias("lost"))
    )
    # Safe to broadcast: there is at most one row per requested phantom delivery.
    return df.join(F.broadcast(losses), ["node_id", timestamp_col], "left").fillna(
        0, ["lost"]
    )


def inject_phantoms(events: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Subtract each phantom delivery's units from its store's next stock snapshot.

    Losses are summed, so ``stock_on_hand`` is widened to ``bigint``.
    """
    adjusted_stock = F.col("stock_on_hand") - null_as_zero(
        F.when(is_type(SNAPSHOT), F.col("lost"))
    )
    joined = _with_lost_units(events, "event_timestamp", deliveries)
    return joined.withColumn("stock_on_hand", adjusted_stock).select(*events.columns)


def evaluate_phantom_detection(
    corrupted: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Label each delivery with its detection outcome. The detector reads only the corrupted log."""
    detections = phantom_replenishment(corrupted).select(
        "event_id", F.lit(True).alias("detected")
    )
    injected = F.col("injected")
    detected = null_as_false("detected")
    outcome = F.when(injected & detected, "caught").when(injected, "missed")
    with_losses = _with_lost_units(deliveries, "count_timestamp", deliveries)
    return with_losses.join(detections, "event_id", "left").select(
        *deliveries.columns,
        (F.col("count_clean") - F.col("lost")).alias("count_drilled"),
        detected.alias("detected"),
        outcome.when(detected, "false_alarm").otherwise("quiet").alias("outcome"),
    )


def phantom_score(evaluated: DataFrame) -> DataFrame:
    """Return one row with recall and the injected, caught, missed and false positive counts."""
    outcomes = ("caught", "missed", "false_alarm")
    counts = (
        F.count_if(F.col("outcome") == outcome).alias(outcome) for outcome in outcomes
    )
    totals = evaluated.agg(F.count_if("injected").alias("injected"), *counts)
    return totals.withColumn("recall", F.try_divide("caught", "injected"))
