"""Warehouse layers: raw (as landed), bronze (typed, flagged), silver (cleaned), gold (metrics)."""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwarden.functions.clock import event_month, year_month
from stockwarden.functions.logic import null_as_zero
from stockwarden.operators import (
    bronze,
    demand,
    flags,
    ingest,
    nodes,
    profiles,
    root_cause,
    silver,
)
from stockwarden.operators.network import flatten_hierarchy
from stockwarden.operators.stock_checks import sequence_silver
from stockwarden.plans.inputs import Inputs
from stockwarden.policy import DEFAULT_POLICY, Policy
from stockwarden.session import run_concurrently
from stockwarden.sources.csv_files import read_raw
from stockwarden.sources.schemas import TABLES
from stockwarden.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RAW_TABLES = (
    "raw_events",
    "raw_nodes",
    "dim_node",
    "dim_scanner",
    "dim_product",
    "dim_supplier",
)
LAYERS = ("bronze", "silver", "gold")

# Ranks firmware versions by discrepancy count over the warehouse views. Scans one bronze partition.
FIRMWARE_RANKING = """
    WITH per_scanner AS (
        SELECT device_id, node_id AS assigned_node_id, count(*) AS discrepancies
        FROM bronze_events
        WHERE any_flag AND event_month = year(:month) * 100 + month(:month)
        GROUP BY ALL
    ),
    per_store AS (
        SELECT firmware_version, assigned_node_id AS node_id, sum(discrepancies) AS discrepancies
        FROM per_scanner JOIN raw_dim_scanner USING (device_id, assigned_node_id)
        WHERE firmware_version IS NOT NULL
        GROUP BY ALL
    ),
    per_version AS (
        SELECT
            firmware_version,
            sum(discrepancies) AS firmware_total,
            count(*) AS stores_affected,
            dense_rank() OVER (ORDER BY sum(discrepancies) DESC) AS firmware_rank
        FROM per_store
        GROUP BY firmware_version
    )
    SELECT * FROM per_store JOIN per_version USING (firmware_version)
"""


class _LayerBuilder:
    """Steps of a pipeline run. Each overwrites one table and reads upstream tables from storage."""

    def __init__(
        self, spark: SparkSession, data_dir: str, warehouse: str | None, policy: Policy
    ) -> None:
        self.inputs = Inputs(spark, data_dir, policy)
        self.store = Warehouse(spark, warehouse)
        self.policy = policy
        self.lineage = self.inputs.lineage("raw_events")
        self.steps = {
            "bronze": (
                self.bronze_events,
                self.bronze_rejected_events,
                self.bronze_ingestion_log,
                self.bronze_nodes,
            ),
            "silver": (self.silver_events,),
            "gold": (self.firmware_discrepancies,),
        }

    def bronze_events(self) -> DataFrame:
        lookups = (self.inputs.devices, self.inputs.formats)
        df = bronze.bronze_events(
            self.inputs.events, *lookups, self.lineage, self.policy
        )
        return self.store.replace(
            "bronze", "bronze_events", df, event_month=event_month()
        )

    def bronze_rejected_events(self) -> DataFrame:
        df = ingest.get_rejected_events(self.inputs.events, self.lineage)
        return self.store.replace("bronze", "bronze_rejected_events", df)

    def bronze_ingestion_log(self) -> DataFrame:
        accepted = self.store.read("bronze", "bronze_events")
        rejected = self.store.read("bronze", "bronze_rejected_events")
        return self.audit(accepted, rejected)

    def audit(self, accepted: DataFrame, rejected: DataFrame) -> DataFrame:
        df = bronze.build_ingestion_log(
            self.inputs["raw_events"], accepted, rejected, self.lineage
        )
        return self.store.replace("bronze", "bronze_ingestion_log", df)

    def bronze_nodes(self) -> DataFrame:
        lineage = replace(
            self.inputs.lineage("raw_nodes"), run_time=self.lineage.run_time
        )
        raw_nodes = self.inputs["raw_nodes"]
        dim_node = self.inputs["dim_node"]
        df = nodes.bronze_nodes(raw_nodes, dim_node, lineage, self.policy)
        stored = self.store.replace("bronze", "bronze_nodes", df)
        self.store.report(
            node_quality=nodes.node_quality(stored),
            corrupt_cities=nodes.corrupt_city_report(stored),
        )
        return stored

    def silver_events(self) -> DataFrame:
        flagged = self.store.read("bronze", "bronze_events").drop("event_month")
        df = silver.silver_events(flagged, self.policy)
        stored = self.store.replace(
            "silver", "silver_events", df, event_month=event_month()
        )
        self.store.report(
            correction_counts=silver.correction_counts(stored),
            quarantine_summary=silver.quarantine_summary(stored),
        )
        return stored

    def firmware_discrepancies(self) -> DataFrame:
        in_last_month = F.col("event_month") == year_month(
            F.lit(self.policy.window_end)
        )
        return self.rank_firmware(
            self.store.read("bronze", "bronze_events").filter(in_last_month)
        )

    def rank_firmware(self, flagged: DataFrame) -> DataFrame:
        scanners = self.inputs["dim_scanner"]
        last_month = self.policy.window_end
        df = root_cause.firmware_discrepancies(flagged, scanners, last_month)
        return self.store.replace("gold", "firmware_discrepancies", df)


def _load_raw(inputs: Inputs, store: Warehouse) -> dict[str, DataFrame]:
    """Land each feed as CSV, overwrite its raw table as strings, and return the stored tables."""

    def load_table(name: str) -> DataFrame:
        landing_path = store.export("landing", name, inputs[name], compressed=True)
        return store.replace(
            "raw", name, read_raw(store.spark, landing_path, TABLES[name])
        )

    load_tasks = (partial(load_table, name) for name in RAW_TABLES)
    return dict(zip(RAW_TABLES, run_concurrently(store.spark, load_tasks)))


def load_raw_layer(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Land the six feeds as CSV and load them in full into the raw layer as unmodified strings.

    Returns row, null and character counts per column for reconciliation with the source.
    """
    tables = _load_raw(Inputs(spark, data_dir), Warehouse(spark, warehouse))
    stats = (
        profiles.profile_loaded_table(name, df, TABLES[name])
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, stats)


def bronze_events(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Ingest the scanner feed into bronze with typed columns, 21 data quality flags and lineage."""
    return _LayerBuilder(spark, data_dir, warehouse, policy).bronze_events()


def bronze_rejected_events(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Quarantine unidentifiable feed rows with their rejection reason and lineage."""
    return _LayerBuilder(
        spark, data_dir, warehouse, DEFAULT_POLICY
    ).bronze_rejected_events()


def bronze_ingestion_log(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write the bronze audit log: input, rejected, flagged, clean and per-flag row counts."""
    builder = _LayerBuilder(spark, data_dir, warehouse, policy)
    rejected = ingest.get_rejected_events(builder.inputs.events, builder.lineage)
    return builder.audit(builder.inputs.flagged, rejected)


def bronze_nodes(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Ingest the node feed into bronze with the city from master data and six integrity flags."""
    return _LayerBuilder(spark, data_dir, warehouse, policy).bronze_nodes()


def silver_events(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Build bronze, then silver: fix clock drift, quarantine unrecoverable times, impute lags."""
    builder = _LayerBuilder(spark, data_dir, warehouse, policy)
    builder.bronze_events()
    return builder.silver_events()


def silver_sequenced_events(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Build silver, then sequence events per node and product and flag out-of-order sales.

    The stored table retains all silver rows and columns.
    """
    store = Warehouse(spark, warehouse)
    df = sequence_silver(silver_events(spark, data_dir, store.root, policy))
    stored = store.replace(
        "silver", "silver_sequenced_events", df, event_month=event_month()
    )
    return stored.select(
        *(
            "event_id",
            "event_type",
            "node_id",
            "product_id",
            "event_timestamp",
            "stock_on_hand",
        ),
        *("event_seq", "flag_out_of_order", "flag_count", "any_flag"),
    )


def firmware_discrepancies(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Rank firmware versions by last month's discrepancy count, with a breakdown by store."""
    builder = _LayerBuilder(spark, data_dir, warehouse, policy)
    inputs = builder.inputs
    last_month_events = root_cause.flag_month(
        inputs.accepted, inputs.devices, inputs.formats, policy.window_end, policy
    )
    return builder.rank_firmware(last_month_events)


def gold_daily_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish validated daily sales and returns for every store, regional hub and mother hub."""
    inputs = Inputs(spark, data_dir, policy)
    resolved = silver.resolve_timestamps(
        ingest.filter_timestamped(inputs.accepted), inputs.devices, policy
    )
    events = flags.with_flags(resolved, [flags.flag_fat_finger], policy)
    daily_sales = demand.roll_up_daily_sales(
        events, flatten_hierarchy(inputs["dim_node"])
    )
    return Warehouse(spark, warehouse).replace("gold", "daily_sales", daily_sales)


def run_layers(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    layers: Sequence[str] = LAYERS,
) -> DataFrame:
    """Build the given layers (all, in order, by default) and summarize the stored tables.

    Unknown layers are skipped with a warning. If a step fails, its exception is re-raised and
    completed tables are left in place, so the run can be restarted from a later layer.
    """
    builder = _LayerBuilder(spark, data_dir, warehouse, policy)
    for layer in layers:
        if layer not in builder.steps:
            log.warning(
                "skipping unknown layer %r; the layers are %s", layer, ", ".join(LAYERS)
            )
        for step in builder.steps.get(layer, ()):
            log.info("%s: %s started", layer, step.__name__)
            start_time = time.monotonic()
            try:
                step()
            except Exception:
                log.error("%s: %s failed", layer, step.__name__)
                raise
            log.info(
                "%s: %s done in %.1f s",
                layer,
                step.__name__,
                time.monotonic() - start_time,
            )

    tables = [
        (layer, step.__name__)
        for layer, steps in builder.steps.items()
        for step in steps
    ]
    stored = {
        table[1]: builder.store.read(*table)
        for table in tables
        if builder.store.has(*table)
    }
    return bronze.summarize_layers(spark, stored)


def _build_catalogue_entry(
    spark: SparkSession, layer: str, name: str, view: str
) -> DataFrame:
    """Return a table's total and flagged row counts, queried through its SQL view."""
    df = spark.table(view)
    if "any_flag" in df.columns:
        flagged_count = F.count_if("any_flag")
    elif "discrepancies" in df.columns:
        flagged_count = null_as_zero(F.sum("discrepancies"))
    else:
        flagged_count = F.lit(None).cast("bigint")
    return df.agg(
        F.lit(layer).alias("layer"),
        F.lit(name).alias("table_name"),
        F.lit(view).alias("sql_name"),
        F.count("*").alias("row_count"),
        flagged_count.alias("flagged_rows"),
    )


def sql_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Build all layers from raw to gold and register each table as a SQL view.

    Each layer reads only stored tables, and gold is built by a SQL query over their views. Returns
    one row per table, including the view name registered in the session.
    """
    store = Warehouse(spark, warehouse)
    tables = [("raw", name) for name in _load_raw(Inputs(spark, data_dir), store)]
    builder = _LayerBuilder(spark, f"{store.root}/raw", store.root, policy)
    for layer in ("bronze", "silver"):
        for step in builder.steps[layer]:
            step()
            tables.append((layer, step.__name__))
    views = {table: store.create_view(*table) for table in tables}

    gold_table = ("gold", "firmware_discrepancies")
    store.replace(
        *gold_table, spark.sql(FIRMWARE_RANKING, {"month": policy.window_end})
    )
    views[gold_table] = store.create_view(*gold_table)
    entries = (
        _build_catalogue_entry(spark, *table, view) for table, view in views.items()
    )
    return reduce(DataFrame.unionByName, entries)
