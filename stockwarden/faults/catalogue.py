"""The 25 known fault modes and a summary of how often each occurs in a feed."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwarden.sources.tables import create_literal_table


class FaultMode(NamedTuple):
    """A type of data fault, its remediation, and the bronze flag that marks it, if any."""

    name: str
    fix: str
    flag: str | None = None


MODES_BY_CATEGORY = {
    "Temporal": range(1, 7),
    "Structural": range(7, 12),
    "Operational": range(12, 18),
    "Market": range(18, 24),
    "LAD": range(24, 26),
}

FAULT_MODES = {
    1: FaultMode("Clock fell back to UTC", "Add the zone offset", "flag_utc_drift"),
    2: FaultMode(
        "Zone offset added twice over", "Move back 11 hours to the session's date"
    ),
    3: FaultMode(
        "Buffer stamped at day's end", "Quarantine the time", "flag_batch_heartbeat"
    ),
    4: FaultMode(
        "Clock running days ahead", "Quarantine the time", "flag_future_timestamp"
    ),
    5: FaultMode(
        "Time cut to its date", "Quarantine the time", "flag_midnight_rollover"
    ),
    6: FaultMode(
        "Lag stuck at one value", "Use the node's median lag", "flag_lag_smear"
    ),
    7: FaultMode(
        "Word typed into a quantity", "Drop the suffix", "flag_schema_poison_units"
    ),
    8: FaultMode(
        "Decimal comma", "Read the comma as a point", "flag_decimal_separator"
    ),
    9: FaultMode("Junk in a city name", "Take the city from the node master"),
    10: FaultMode(
        "Return without a reason", "Use the commonest reason", "flag_null_rto_reason"
    ),
    11: FaultMode(
        "Cases counted as units", "Multiply by the case size", "flag_uom_mismatch"
    ),
    12: FaultMode(
        "Sale beyond the stock", "Review with the last delivery", "flag_ghost_inventory"
    ),
    13: FaultMode(
        "Event sent twice", "Keep the first to arrive", "flag_exact_duplicate"
    ),
    14: FaultMode("Retry within a second", "Keep the earliest", "flag_near_duplicate"),
    15: FaultMode("Store silent for days", "Carry the last stock count forward"),
    16: FaultMode(
        "Return never restocked", "Recount the shelf", "flag_reverse_logistics_void"
    ),
    17: FaultMode(
        "Transfer without a sender", "Leave out of the ledger", "flag_lateral_orphan"
    ),
    18: FaultMode(
        "Tax included in a quantity", "Divide by the tax factor", "flag_gst_drift"
    ),
    19: FaultMode("Retired product id", "Map to the current id", "flag_sku_migration"),
    20: FaultMode(
        "Stuck key in a quantity", "Cap at three deviations", "flag_fat_finger"
    ),
    21: FaultMode("Floating-point noise", "Keep two decimal places"),
    22: FaultMode("Stock below zero", "Set the stock to zero", "flag_negative_stock"),
    23: FaultMode("Feed throttled on a peak day", "Leave the day out of demand models"),
    24: FaultMode(
        "Upload days late", "Store apart from timely events", "flag_late_arriving"
    ),
    25: FaultMode("Sale and delivery swapped", "Order each shelf by event time"),
}

FLAG_BY_MODE = {mode: fault.flag for mode, fault in FAULT_MODES.items() if fault.flag}


def fault_catalogue(spark: SparkSession) -> DataFrame:
    """Return one row per fault mode with its category, name and fix."""
    rows = [
        (mode, category, FAULT_MODES[mode].name, FAULT_MODES[mode].fix)
        for category, modes in MODES_BY_CATEGORY.items()
        for mode in modes
    ]
    return create_literal_table(spark, ["mode", "category", "name", "silver_fix"], rows)


def anomaly_summary(
    raw: DataFrame, bronze: DataFrame, detections_by_mode: Mapping[int, DataFrame]
) -> DataFrame:
    """Return one row per fault mode with its detection count and the total across all modes.

    Modes with a bronze flag are counted in one pass over ``bronze``. ``detections_by_mode`` holds
    the detector output for each remaining mode. Modes overlap, so the anomaly rate can exceed 1.
    """
    flag_counts = (
        F.struct(F.lit(mode).alias("mode"), F.count_if(flag).alias("detected"))
        for mode, flag in FLAG_BY_MODE.items()
    )
    detector_counts = (
        df.agg(F.lit(mode), F.count("*")) for mode, df in detections_by_mode.items()
    )
    flag_summary = bronze.agg(F.array(*flag_counts).alias("lines")).select(
        F.inline("lines")
    )
    total = F.sum("detected").over(Window.partitionBy())
    return (
        reduce(DataFrame.union, detector_counts, flag_summary)
        .join(fault_catalogue(raw.sparkSession), "mode")
        .select(
            "mode",
            "category",
            "name",
            "detected",
            "silver_fix",
            total.alias("total_detected"),
        )
        .withColumn(
            "anomaly_rate",
            F.try_divide("total_detected", raw.agg(F.count("*")).scalar()),
        )
        .sortWithinPartitions("mode")
    )
