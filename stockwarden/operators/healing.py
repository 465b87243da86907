"""Apply all repairs in order to produce a single cleaned event table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwarden.functions.clock import midnight
from stockwarden.operators import repairs
from stockwarden.operators.clocks import NO_CORRECTION, repair_device_clocks
from stockwarden.operators.coverage import fill_blackouts
from stockwarden.operators.duplicates import drop_marked_duplicates, mark_duplicates
from stockwarden.operators.skew import find_hot_keys_per_key_set
from stockwarden.policy import DEFAULT_POLICY, Policy
from stockwarden.sources.schemas import EVENTS
from stockwarden.sources.scratch import materialize
from stockwarden.vocabulary import SHELF_KEYS, SNAPSHOT

# Maps each repair to the flag column that marks the rows it changed.
_FLAG_BY_REPAIR = {
    "canonicalize_sku": "sku_migrated",
    "cases_to_units": "cases_converted",
    "floor_stock": "stock_adjustment_error",
    "repair_device_clocks": "clock_repaired",
    "remove_gst": "gst_removed",
    "cap_outliers": "fat_finger_anomaly",
    "impute_return_reasons": "imputed",
}


@dataclass(frozen=True)
class HealingResult:
    """The repaired events with their audit columns, and the dropped duplicates."""

    events: DataFrame
    dropped: DataFrame


def heal_events(
    accepted: DataFrame,
    devices: DataFrame,
    formats: DataFrame,
    products: DataFrame,
    nodes: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> HealingResult:
    """Repair IDs and timestamps, deduplicate, repair quantities and reasons, then fill blackouts.

    Order matters: duplicates only match once their IDs and timestamps are corrected, and medians,
    outlier caps and most frequent return reasons must be computed on deduplicated data.
    """
    hot_products, hot_devices, hot_shelves = find_hot_keys_per_key_set(
        repairs.canonicalize_sku(accepted, policy),
        ["product_id"],
        ["device_id"],
        SHELF_KEYS,
    )
    typed = accepted.select(*EVENTS, "arrived_at")
    clock_corrected = repair_device_clocks(
        repairs.repair_values(typed, formats, policy, hot_products),
        devices,
        hot_devices,
    ).withColumn("clock_repaired", F.col("correction") != NO_CORRECTION)
    # Materialize once: four aggregations each read a few columns of the deduplicated events.
    marked = materialize(mark_duplicates(clock_corrected, policy, hot_shelves))
    deduplicated = drop_marked_duplicates(marked)

    capped = repairs.cap_outliers(
        repairs.remove_gst(deduplicated, formats, policy), policy
    )
    observed = repairs.impute_return_reasons(capped, products, policy).drop("category")
    inferred = fill_blackouts(deduplicated, nodes, policy).select(
        "node_id",
        "stock_on_hand",
        "source",
        F.lit(SNAPSHOT).alias("event_type"),
        midnight("business_date").alias("event_timestamp"),
        F.lit(NO_CORRECTION).alias("correction"),
        *(
            F.lit(0).alias(units_col)
            for units_col in ("units_sold", "units_rto", "units_transferred")
        ),
        *(F.lit(False).alias(flag) for flag in _FLAG_BY_REPAIR.values()),
    )
    return HealingResult(
        events=observed.withColumn("source", F.lit("observed")).unionByName(
            inferred, allowMissingColumns=True
        ),
        dropped=marked.filter(F.isnotnull("duplicate")),
    )


def build_repair_report(result: HealingResult) -> DataFrame:
    """Return one row per repair with counts of the rows it changed, dropped and added.

    A row that was changed and later dropped as a duplicate counts under both repairs.
    """
    outcomes = ("changed", "dropped", "added")

    def build_report_row(repair: str, outcome: str, condition: Column) -> Column:
        counts = (
            (F.count_if(condition) if o == outcome else F.lit(0)).alias(o)
            for o in outcomes
        )
        return F.struct(F.lit(repair).alias("repair"), *counts)

    report_rows = F.array(
        *(
            build_report_row(repair, "changed", F.col(flag))
            for repair, flag in _FLAG_BY_REPAIR.items()
        ),
        build_report_row(
            "drop_exact_duplicates", "dropped", F.col("duplicate") == "exact"
        ),
        build_report_row(
            "drop_near_duplicates", "dropped", F.col("duplicate") == "near"
        ),
        build_report_row("fill_blackouts", "added", F.col("source") == "inferred"),
    )
    all_events = result.events.unionByName(result.dropped, allowMissingColumns=True)
    return all_events.agg(report_rows.alias("lines")).select(F.inline("lines"))
