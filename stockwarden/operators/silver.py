"""Bronze-to-silver transformations: timestamp correction, quarantine and lag imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwarden.functions.clock import UTC_OFFSET
from stockwarden.functions.logic import any_of
from stockwarden.operators.clocks import NO_CORRECTION, UTC_CORRECTION
from stockwarden.operators.flags import with_temporal_flags
from stockwarden.operators.skew import join_lookup
from stockwarden.operators.statistics import compute_medians
from stockwarden.policy import DEFAULT_POLICY, Policy
from stockwarden.sources.scratch import materialize
from stockwarden.sources.sizes import fits_broadcast


def correct_utc_drift(bronze: DataFrame) -> DataFrame:
    """Convert timestamps flagged for UTC drift to local time, preserving the raw timestamp."""
    event_ts = F.col("event_timestamp")
    has_drift = F.col("flag_utc_drift")
    return bronze.withColumns(
        {
            "event_timestamp_raw": event_ts,
            "event_timestamp": F.when(has_drift, event_ts + UTC_OFFSET).otherwise(
                event_ts
            ),
            "ts_correction_applied": F.when(has_drift, UTC_CORRECTION).otherwise(
                NO_CORRECTION
            ),
        }
    )


def quarantine_timestamps(bronze: DataFrame) -> DataFrame:
    """Flag unrecoverable timestamps. The rows are retained, but time series must exclude them."""
    quarantine_flags = (
        "flag_future_timestamp",
        "flag_batch_heartbeat",
        "flag_midnight_rollover",
    )
    return bronze.withColumn("ts_quarantined", any_of(quarantine_flags))


def median_lag(bronze: DataFrame) -> DataFrame:
    """Compute the exact median lag per node, excluding rows flagged for smeared or extreme lag."""
    is_valid = ~any_of(("flag_lag_smear", "flag_extreme_lag")) & F.isnotnull("node_id")
    return compute_medians(
        bronze.filter(is_valid), ["node_id"], "processing_lag_hours", "median_lag_hours"
    )


def impute_lag(bronze: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Impute the node's median lag for ``flag_lag_smear`` rows, preserving real upload delays."""
    has_lag_smear = F.col("flag_lag_smear")
    imputed_lag = F.coalesce("median_lag_hours", F.lit(policy.fallback_lag_hours))
    lag = F.when(has_lag_smear, imputed_lag).otherwise(F.col("processing_lag_hours"))
    affected_df = materialize(bronze.filter(has_lag_smear).select("node_id").distinct())
    # Only affected nodes need a median, but the semi join pays off only if they can be broadcast.
    baseline_df = (
        bronze.join(affected_df, "node_id", "left_semi")
        if fits_broadcast(affected_df)
        else bronze
    )
    with_median_df = join_lookup(
        bronze, median_lag(baseline_df), ["node_id"], only=has_lag_smear
    )
    return with_median_df.withColumn("processing_lag_hours", lag).drop(
        "median_lag_hours"
    )


def silver_events(bronze: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Build one silver row per bronze row. The flags and row hash still describe the raw row."""
    return quarantine_timestamps(correct_utc_drift(impute_lag(bronze, policy)))


def resolve_timestamps(
    events: DataFrame, devices: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Correct and quarantine accepted events' timestamps as in silver, with no bronze shuffle."""
    return quarantine_timestamps(
        correct_utc_drift(with_temporal_flags(events, devices, policy))
    )


def correction_counts(silver: DataFrame) -> DataFrame:
    """Count rows by the timestamp correction applied."""
    return silver.groupBy("ts_correction_applied").agg(F.count("*").alias("events"))


def quarantine_summary(silver: DataFrame) -> DataFrame:
    """Return the row count and timestamp range by quarantine status."""
    return silver.groupBy("ts_quarantined").agg(
        F.count("*").alias("events"),
        F.min("event_timestamp").alias("earliest"),
        F.max("event_timestamp").alias("latest"),
    )
