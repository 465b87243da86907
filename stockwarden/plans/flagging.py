"""Jobs that flag one fault category at a time and trace flags to their root causes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwarden.operators import bronze, flags, root_cause
from stockwarden.operators.ingest import CAST_COLUMNS
from stockwarden.operators.skew import join_lookup
from stockwarden.operators.traits import with_traits
from stockwarden.plans.inputs import Inputs
from stockwarden.policy import DEFAULT_POLICY, Policy
from stockwarden.vocabulary import SHELF_KEYS


def cast_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Safely cast the all-string feed, keeping the raw values of the two often malformed fields."""
    return Inputs(spark, data_dir).events.select(*CAST_COLUMNS)


def temporal_flags(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Flag clock and delay faults in events using the traits of the source scanner."""
    inputs = Inputs(spark, data_dir, policy)
    output_cols = (
        "event_id",
        "node_id",
        "device_id",
        "event_timestamp",
        "processing_lag_hours",
    )
    flagged = flags.with_temporal_flags(inputs.events, inputs.devices, policy)
    return flagged.select(*output_cols, *flags.names(flags.TEMPORAL_FLAGS))


def structural_flags(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Flag unit suffixes, decimal commas, missing return reasons and cases sent as units."""
    inputs = Inputs(spark, data_dir, policy)
    output_cols = (
        "event_id",
        *SHELF_KEYS,
        "event_timestamp",
        "units_sold_raw",
        "processing_lag_hours_raw",
    )
    enriched = with_traits(inputs.events, inputs.formats)
    flagged = flags.with_flags(enriched, flags.STRUCTURAL_FLAGS, policy)
    return flagged.select(*output_cols, *flags.names(flags.STRUCTURAL_FLAGS))


def operational_flags(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Flag ghost sales, returns never restocked, transfers without a source and negative stock."""
    output_cols = (
        "event_id",
        "event_type",
        *SHELF_KEYS,
        "event_timestamp",
        "stock_on_hand",
    )
    flagged = flags.with_flags(
        Inputs(spark, data_dir).events, flags.OPERATIONAL_FLAGS, policy
    )
    return flagged.select(*output_cols, *flags.names(flags.OPERATIONAL_FLAGS))


def duplicate_flags(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Flag exact duplicates and sub-second near-duplicates without dropping any rows."""
    output_cols = (
        "event_id",
        "event_type",
        *SHELF_KEYS,
        "event_timestamp",
        "units_sold",
    )
    enriched = flags.with_duplicate_metrics(
        Inputs(spark, data_dir).events.select(*output_cols)
    )
    metrics = enriched.select(*output_cols, "group_size", "gap_seconds")
    return flags.with_flags(metrics, flags.DUPLICATE_FLAGS, policy)


def market_flags(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Flag tax-inflated quantities, retired product ids and data entry errors in sales."""
    inputs = Inputs(spark, data_dir, policy)
    events = inputs.events.select("event_id", "event_type", *SHELF_KEYS, "units_sold")
    enriched = join_lookup(events, flags.median_units(events), SHELF_KEYS)
    flagged = flags.with_flags(
        with_traits(enriched, inputs.formats), flags.MARKET_FLAGS, policy
    )
    return flagged.select(*enriched.columns, *flags.names(flags.MARKET_FLAGS))


def flag_samples(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return five sample rows and the total row count for each fault flag, for triage."""
    return bronze.flag_samples(Inputs(spark, data_dir, policy).flagged)


def cohort_fault_rates(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare event fault rates inside and outside each scanner and supplier cohort."""
    inputs = Inputs(spark, data_dir, policy)
    return root_cause.cohort_fault_rates(inputs.flagged, inputs.devices, inputs.formats)


def scanner_repair_list(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Trace faulty events to their scanner and physical cause, and rank repairs by priority."""
    inputs = Inputs(spark, data_dir, policy)
    # Ties between simultaneous duplicates from different scanners must break as they do in bronze.
    traits = (inputs.devices, inputs.formats)
    flagged = bronze.flag_events(
        inputs.accepted, *traits, policy, tiebreak=["device_id"]
    )
    return root_cause.scanner_repair_list(flagged, inputs["dim_scanner"])


def supplier_scorecard(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rank suppliers by the faults their feeds cause, with their declared format and score."""
    inputs = Inputs(spark, data_dir, policy)
    flagged = root_cause.flag_supplier_faults(inputs.accepted, inputs.formats, policy)
    return root_cause.supplier_scorecard(
        flagged, inputs["dim_product"], inputs["dim_supplier"]
    )
