"""Evaluate repair accuracy by comparing a healed event log with the ground truth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwarden.functions.logic import labels_where, null_as_zero

# The fields that a fault or a repair can change.
COMPARED_FIELDS = (
    "event_timestamp",
    "product_id",
    "units_sold",
    "units_rto",
    "units_transferred",
    "source_node",
    "stock_on_hand",
    "rto_reason",
    "processing_lag_hours",
)


def evaluate_healing(
    clean: DataFrame, injected: DataFrame, healed: DataFrame
) -> DataFrame:
    """Return one row per clean event with its injected modes, earliest healed row and outcome.

    ``injected`` holds the injector's annotated rows, including dropped rows and duplicates.
    """
    # An event has one row and at most one copy per duplicating mode, so these lists are short.
    distinct_modes = F.array_sort(F.array_distinct(F.flatten(F.collect_list("modes"))))
    modes_by_event = (
        injected.filter(F.size("modes") > 0)
        .groupBy("event_id")
        .agg(distinct_modes.alias("modes"))
    )
    nulls_last_key = F.struct(
        F.isnull("event_timestamp").alias("untimed"), *COMPARED_FIELDS
    )
    healed_by_event = healed.groupBy("event_id").agg(
        F.count("*").alias("healed_rows"), F.min(nulls_last_key).alias("healed")
    )

    is_retained = F.isnotnull("healed_rows")
    has_fault = F.isnotnull("modes")
    healed_row = F.col("healed")
    mismatches = {
        name: ~healed_row[name].eqNullSafe(F.col(name))
        for name in sorted(COMPARED_FIELDS)
    }
    wrong_fields = labels_where(
        {name: is_retained & differs for name, differs in mismatches.items()}
    )
    is_correct = (F.col("healed_rows") == 1) & (F.size("wrong_fields") == 0)
    outcome = (
        F.when(~is_retained, "lost")
        .when(is_correct, F.when(has_fault, "restored").otherwise("intact"))
        .otherwise(F.when(has_fault, "unrepaired").otherwise("harmed"))
    )
    joined = clean.join(healed_by_event, "event_id", "left").join(
        modes_by_event, "event_id", "left"
    )
    return joined.withColumn("wrong_fields", wrong_fields).select(
        *("event_id", "event_type", "node_id"),
        F.coalesce("modes", F.array().cast("array<int>")).alias("modes"),
        null_as_zero("healed_rows").alias("healed_rows"),
        *(healed_row[name].alias(name) for name in COMPARED_FIELDS),
        "wrong_fields",
        outcome.alias("outcome"),
    )


def healing_outcomes(evaluated: DataFrame) -> DataFrame:
    """Count events per mode and outcome. Rows with a null mode count every event once."""
    overall = F.array(F.lit(None).cast("int"))
    per_mode = evaluated.select(
        F.explode(F.concat(overall, "modes")).alias("mode"), "outcome"
    )
    return per_mode.groupBy("mode", "outcome").agg(F.count("*").alias("events"))
