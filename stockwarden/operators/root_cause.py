"""Root cause analysis of flagged events by firmware version, scanner cohort and supplier."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwarden.functions.clock import midnight
from stockwarden.functions.logic import (
    any_of,
    null_as_false,
    null_as_zero,
    all_not_null,
)
from stockwarden.operators import flags
from stockwarden.operators.bronze import flag_events
from stockwarden.operators.ingest import with_pushdown_barrier
from stockwarden.operators.skew import join_lookup
from stockwarden.operators.statistics import with_dense_rank
from stockwarden.operators.traits import DEVICE_COHORTS, FORMAT_COHORTS, with_traits
from stockwarden.policy import DEFAULT_POLICY, Policy
from stockwarden.sources.scratch import materialize

# Flag rules for faults that a supplier's feed can cause, keyed by scorecard column name.
SUPPLIER_FAULTS = {
    "unit_suffix": flags.flag_schema_poison_units,
    "decimal_comma": flags.flag_decimal_separator,
    "uom_mismatch": flags.flag_uom_mismatch,
    "gst_drift": flags.flag_gst_drift,
}

# Flag rules that indicate a fault in each scanner component.
SYMPTOMS_BY_CAUSE = {
    "firmware": (flags.flag_future_timestamp, flags.flag_midnight_rollover),
    "network": (flags.flag_batch_heartbeat, flags.flag_extreme_lag),
    "touchscreen": (flags.flag_near_duplicate, flags.flag_fat_finger),
}


def _in_month(month: date, lookback: timedelta = timedelta()) -> Column:
    month_start = month.replace(day=1)
    next_month_start = (month_start + timedelta(days=31)).replace(day=1)
    event_ts = F.col("event_timestamp")
    return (event_ts >= midnight(month_start) - lookback) & (
        event_ts < midnight(next_month_start)
    )


def flag_month(
    events: DataFrame,
    devices: DataFrame,
    product_traits: DataFrame,
    month: date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return one month's events with their exact bronze flags, without flagging the whole feed.

    From other months, the flags need only a short lookback for near-duplicate detection and the
    tax-prone sales for medians. All other rows are filtered out before the shuffle.
    """
    is_relevant = flags.is_tax_prone() | _in_month(
        month, timedelta(seconds=policy.echo_seconds)
    )
    enriched_df = with_traits(
        with_pushdown_barrier(events, "event_timestamp"), product_traits
    )
    relevant_df = enriched_df.filter(is_relevant).select(*events.columns)
    return flag_events(relevant_df, devices, product_traits, policy).filter(
        _in_month(month)
    )


def firmware_discrepancies(
    bronze: DataFrame, scanners: DataFrame, month: date
) -> DataFrame:
    """Rank firmware versions by flagged event count in a month and list the affected stores.

    The join key includes both device and node because device IDs are not unique across nodes.
    """
    scanner_counts_df = (
        bronze.filter(F.col("any_flag") & _in_month(month))
        .groupBy("device_id", "node_id")
        .count()
    )
    registry_df = scanners.filter(F.isnotnull("firmware_version")).select(
        "device_id", F.col("assigned_node_id").alias("node_id"), "firmware_version"
    )
    store_counts_df = materialize(
        scanner_counts_df.join(registry_df, ["device_id", "node_id"])
        .groupBy("firmware_version", "node_id")
        .agg(F.sum("count").alias("discrepancies"))
    )
    version_counts_df = store_counts_df.groupBy("firmware_version").agg(
        F.sum("discrepancies").alias("firmware_total"),
        F.count("*").alias("stores_affected"),
    )
    ranked_df = with_dense_rank(version_counts_df, "firmware_total", "firmware_rank")
    return join_lookup(store_counts_df, ranked_df, ["firmware_version"])


def scanner_repair_list(bronze: DataFrame, scanners: DataFrame) -> DataFrame:
    """Return one row per scanner and root cause, ranked by faulty event count within each cause.

    Scanners, registered or not, are identified by node and device ID. An event counts toward every
    cause it matches. If a scanner's clock battery is registered as dead, all of its events count
    toward ``clock_battery``.
    """
    scanner_keys = ["node_id", "device_id"]
    cause_conditions = {
        cause: any_of(flags.names(rules)) for cause, rules in SYMPTOMS_BY_CAUSE.items()
    }
    count_exprs = (
        F.count_if(condition).alias(cause)
        for cause, condition in cause_conditions.items()
    )
    identified_df = bronze.filter(all_not_null(*scanner_keys))
    scanner_counts_df = identified_df.groupBy(*scanner_keys).agg(
        F.count("*").alias("events"), *count_exprs
    )
    registry_df = scanners.select(
        F.col("assigned_node_id").alias("node_id"),
        *("device_id", "firmware_version", "last_calibrated", "battery_backed_rtc"),
        F.lit(True).alias("registered"),
    )
    detail_cols = ("registered", "firmware_version", "last_calibrated", "events")
    cause_counts_df = (
        scanner_counts_df.join(registry_df, scanner_keys, "left")
        .withColumn("registered", null_as_false("registered"))
        .withColumn(
            "clock_battery", F.when(~F.col("battery_backed_rtc"), F.col("events"))
        )
        .unpivot(
            [*scanner_keys, *detail_cols],
            ["clock_battery", *cause_conditions],
            "cause",
            "faulty_events",
        )
        .filter("faulty_events > 0")
        .select(*scanner_keys, "cause", *detail_cols, "faulty_events")
        .withColumn("fault_share", F.col("faulty_events") / F.col("events"))
    )
    return with_dense_rank(
        materialize(cause_counts_df), "faulty_events", "repair_rank", by=["cause"]
    )


def cohort_fault_rates(
    bronze: DataFrame, devices: DataFrame, product_traits: DataFrame
) -> DataFrame:
    """Compute the flagged event rate inside and outside each scanner and supplier cohort."""
    device_counts_df = (
        with_traits(
            bronze.select("device_id", "product_id", "any_flag"), product_traits
        )
        .groupBy("device_id", *FORMAT_COHORTS)
        .agg(F.count("*").alias("events"), F.count_if("any_flag").alias("flagged"))
    )

    def sum_if(condition: Column, count_col: str) -> Column:
        return null_as_zero(F.sum(F.when(condition, F.col(count_col))))

    def compute_flagged_rate(condition: Column) -> Column:
        return F.try_divide(sum_if(condition, "flagged"), sum_if(condition, "events"))

    def build_cohort_stats(cohort: str) -> Column:
        in_cohort = F.col(cohort)
        return F.struct(
            F.lit(cohort).alias("cohort"),
            sum_if(in_cohort, "events").alias("events"),
            sum_if(in_cohort, "flagged").alias("flagged_events"),
            compute_flagged_rate(in_cohort).alias("flagged_share"),
            compute_flagged_rate(~in_cohort).alias("outside_share"),
        )

    cohort_stats = F.array(*map(build_cohort_stats, (*DEVICE_COHORTS, *FORMAT_COHORTS)))
    return (
        with_traits(device_counts_df, devices)
        .agg(cohort_stats.alias("lines"))
        .select(F.inline("lines"))
    )


def flag_supplier_faults(
    events: DataFrame, product_traits: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add only the bronze flags that ``supplier_scorecard`` reads."""
    enriched_df = flags.with_tax_medians(with_traits(events, product_traits))
    return flags.with_flags(enriched_df, SUPPLIER_FAULTS.values(), policy)


def supplier_scorecard(
    bronze: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Rank suppliers by faulty event count, with their declared EDI format and quality score."""
    flag_by_fault = {fault: rule.__name__ for fault, rule in SUPPLIER_FAULTS.items()}
    product_counts_df = bronze.groupBy("product_id").agg(
        F.count("*").alias("events"),
        *(F.count_if(flag).alias(fault) for fault, flag in flag_by_fault.items()),
        F.count_if(any_of(flag_by_fault.values())).alias("faulty_events"),
    )
    count_cols = product_counts_df.columns[1:]
    scorecard_df = (
        suppliers.join(
            products.select("supplier_id", "product_id"), "supplier_id", "left"
        )
        .join(product_counts_df, "product_id", "left")
        .groupBy("supplier_id", "edi_format", "data_quality_score")
        .agg(
            *(
                null_as_zero(F.sum(count_col)).alias(count_col)
                for count_col in count_cols
            )
        )
        .withColumn("fault_rate", F.try_divide("faulty_events", "events"))
    )
    return with_dense_rank(materialize(scorecard_df), "faulty_events", "fault_rank")
