"""Lookup tables for scanner and product cohorts that are prone to particular faults.

Each cohort is a boolean column in a table with one row per ID, so joining it to events never causes
fan-out, even though device IDs are not unique across nodes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwarden.functions.logic import any_of, null_as_false
from stockwarden.operators.skew import join_lookup
from stockwarden.policy import DEFAULT_POLICY, Policy

DEVICE_COHORTS = ("dead_rtc", "old_firmware", "slow", "degraded", "high_failure")
FORMAT_COHORTS = ("email_manual", "sftp_xml", "sftp_csv")


def scanner_conditions(policy: Policy = DEFAULT_POLICY) -> dict[str, Column]:
    """Map each trait name to its predicate on the scanner registry."""
    return {
        "dead_rtc": ~F.col("battery_backed_rtc"),
        "old_firmware": F.col("firmware_version") == policy.old_firmware,
        "slow": F.col("avg_sync_latency_ms") > policy.slow_latency_ms,
        "degraded": F.col("is_degraded"),
        "high_failure": F.col("failure_count_30d") > policy.high_failure_count,
        "outbound_zone": F.col("scanner_zone") == "outbound",
        "returns_zone": F.col("scanner_zone") == "returns",
    }


def device_traits(scanners: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return one row per device ID, with each trait true if any scanner with that ID has it."""
    conditions = scanner_conditions(policy).items()
    return scanners.groupBy("device_id").agg(
        *(
            null_as_false(F.bool_or(condition)).alias(trait)
            for trait, condition in conditions
        )
    )


def build_product_traits(
    products: DataFrame, suppliers: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per product with a known supplier, flagging error-prone EDI formats."""
    regex_flags = "(?i)" if policy.ignore_format_case else ""
    cohort_exprs = [
        F.col("edi_format").rlike(rf"{regex_flags}\A{c}\z").alias(c)
        for c in FORMAT_COHORTS
    ]
    return products.join(suppliers, "supplier_id").select("product_id", *cohort_exprs)


def with_traits(
    events: DataFrame,
    traits: DataFrame,
    only: Column | None = None,
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Enrich events with trait columns, defaulting to false for null or unmatched IDs.

    ``traits`` is the output of ``device_traits`` or ``build_product_traits``, and its first
    column is the join key. ``only`` is a predicate selecting the events that need traits; other
    events may get false. Pass ``hot`` to reuse precomputed hot key hashes.
    """
    join_key, *trait_cols = traits.columns
    return join_lookup(
        events, traits.filter(any_of(trait_cols)), [join_key], only, hot
    ).fillna(False, trait_cols)
