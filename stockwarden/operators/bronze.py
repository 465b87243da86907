"""Build and audit the bronze events table, which holds all identifiable rows, typed and flagged."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwarden.functions.events import row_hash
from stockwarden.functions.logic import labels_where
from stockwarden.functions.parsing import parse_decimal_comma
from stockwarden.operators import flags
from stockwarden.operators.ingest import (
    CAST_COLUMNS,
    Lineage,
    accept_events,
    add_lineage,
)
from stockwarden.operators.packing import ShufflePacking
from stockwarden.operators.skew import find_hot_keys_per_key_set
from stockwarden.operators.statistics import Median
from stockwarden.operators.traits import with_traits
from stockwarden.policy import DEFAULT_POLICY, Policy
from stockwarden.sources.scratch import materialize

FLAG_COLUMNS = tuple(flags.names(flags.EVENT_FLAGS))
BRONZE_COLUMNS = (
    *CAST_COLUMNS,
    *FLAG_COLUMNS,
    "ingested_at",
    "source_file",
    "row_hash",
    "any_flag",
    "flag_count",
)


def flag_events(
    accepted: DataFrame,
    devices: DataFrame,
    formats: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Add all event flags and their roll-up columns, shuffling the events only once.

    Flag counts do not depend on ``tiebreak``, so reports leave it empty, which lets Spark prune
    unused columns before the shuffle.
    """
    cross_row_rules = (*flags.DUPLICATE_FLAGS, flags.flag_gst_drift)
    row_level_rules = [
        rule for rule in flags.EVENT_FLAGS if rule not in cross_row_rules
    ]
    hot_devices, hot_products, hot_groups = find_hot_keys_per_key_set(
        accepted, ["device_id"], ["product_id"], flags.DEDUP_KEYS
    )
    enriched = flags.with_clock_traits(accepted, devices, policy, hot_devices)
    enriched = with_traits(enriched, formats, hot=hot_products)
    # Evaluate row-level flags first so their input columns do not need to be shuffled.
    row_level_bits = flags.encode_flag_bits(row_level_rules, policy).alias("_bits")
    tax_prone_units = F.when(
        flags.is_tax_prone() & F.isnotnull("node_id"), F.col("units_sold")
    )
    lag_packing = ShufflePacking(
        {"processing_lag_hours": parse_decimal_comma(F.col("processing_lag_hours_raw"))}
    )
    with_metrics = flags.with_duplicate_metrics(
        lag_packing.pack(
            enriched.select(*accepted.columns, "sftp_xml", row_level_bits)
        ),
        tiebreak,
        hot=hot_groups,
        median_units_sold=Median(tax_prone_units),
    )
    all_bits = (
        F.col("_bits")
        .bitwiseOR(flags.encode_flag_bits(cross_row_rules, policy))
        .alias("_bits")
    )
    return flags.roll_up_flags(
        lag_packing.unpack(with_metrics).select(*accepted.columns, all_bits), "_bits"
    )


def bronze_events(
    events: DataFrame,
    devices: DataFrame,
    formats: DataFrame,
    lineage: Lineage,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Build the bronze table from typed events, with exactly one output row per accepted row."""
    tiebreak = [name for name in CAST_COLUMNS if name not in flags.DEDUP_KEYS]
    flagged = flag_events(accept_events(events), devices, formats, policy, tiebreak)
    return (
        add_lineage(flagged, lineage)
        .withColumn("row_hash", row_hash())
        .select(*BRONZE_COLUMNS)
    )


def build_ingestion_log(
    raw: DataFrame, bronze: DataFrame, rejected: DataFrame, lineage: Lineage
) -> DataFrame:
    """Build a run's audit row. The three tables are counted independently to expose data loss."""
    return bronze.agg(
        F.count("*").alias("bronze_rows"),
        F.count_if("any_flag").alias("flagged_rows"),
        F.count_if(~F.col("any_flag")).alias("clean_rows"),
        *(
            F.count_if(flag).alias(flag.replace("flag_", "cnt_", 1))
            for flag in FLAG_COLUMNS
        ),
    ).select(
        F.lit(lineage.run_time).alias("run_timestamp"),
        F.lit(lineage.source).alias("source_file"),
        raw.agg(F.count("*")).scalar().alias("input_rows"),
        rejected.agg(F.count("*")).scalar().alias("rejected_rows"),
        "*",
    )


def summarize_layers(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, plus its flagged row count and time range where available."""

    def summarize_table(name: str, table: DataFrame) -> DataFrame:
        has_flags = "any_flag" in table.columns
        flagged_count = (
            F.count_if("any_flag") if has_flags else F.lit(None).cast("bigint")
        )
        has_timestamp = "event_timestamp" in table.columns
        event_time = (
            F.col("event_timestamp")
            if has_timestamp
            else F.lit(None).cast("timestamp_ntz")
        )
        return table.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("total_rows"),
            flagged_count.alias("flagged_rows"),
            (F.count("*") - flagged_count).alias("clean_rows"),
            F.min(event_time).alias("earliest_timestamp"),
            F.max(event_time).alias("latest_timestamp"),
        )

    empty_summary = summarize_table("", spark.range(0)).limit(0)
    return reduce(
        DataFrame.unionByName,
        (summarize_table(*item) for item in tables.items()),
        empty_summary,
    )


def flag_samples(bronze: DataFrame, rows_per_flag: int = 5) -> DataFrame:
    """Return the first ``rows_per_flag`` rows for each flag with its total count, for triage."""
    sample_columns = ("event_id", "node_id", "product_id", "event_timestamp")
    raised_flags = F.when(
        F.col("any_flag"), labels_where({flag: F.col(flag) for flag in FLAG_COLUMNS})
    )
    violations = materialize(
        bronze.select(F.explode(raised_flags).alias("flag"), *sample_columns)
    )
    totals = violations.groupBy("flag").agg(F.count("*").alias("flagged_rows"))
    # Spark also applies the rank limit before the shuffle, so each task sends only its top rows.
    rank = F.row_number().over(
        Window.partitionBy("flag").orderBy(*map(F.asc_nulls_last, sample_columns))
    )
    samples = violations.withColumn("sample_rank", rank).filter(
        F.col("sample_rank") <= rows_per_flag
    )
    return samples.join(totals, "flag").select(
        "flag", "sample_rank", "flagged_rows", *sample_columns
    )
