"""Data completeness checks for store-days with no events or missing stock snapshots."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwarden.functions.clock import date_range, event_date
from stockwarden.functions.events import is_type
from stockwarden.functions.logic import sort_prefix
from stockwarden.operators.ingest import filter_timestamped
from stockwarden.operators.network import build_active_node_days, filter_stores
from stockwarden.policy import DEFAULT_POLICY, Policy
from stockwarden.sources.scratch import materialize
from stockwarden.vocabulary import STOCK_COUNT_TIMES, SNAPSHOT, STORE


def observed_dates(events: DataFrame, *group_keys: str) -> DataFrame:
    """Return the distinct event dates, optionally grouped by ``group_keys``."""
    return (
        filter_timestamped(events)
        .select(*group_keys, event_date().alias("event_date"))
        .distinct()
    )


def find_gap_dates(
    events: DataFrame, nodes: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per store with gaps, listing window dates without events in ``gap_dates``.

    Store opening dates are ignored. Array sizes are bounded by the number of days in the window.
    """
    day = F.col("day")
    date_in_window = F.when(day.between(policy.window_start, policy.window_end), day)
    observed_dates = (
        events.select("node_id", event_date().alias("day"))
        .groupBy("node_id")
        .agg(F.collect_set(date_in_window).alias("heard"))
    )
    window_dates = date_range(F.lit(policy.window_start), F.lit(policy.window_end))
    gap_dates = F.coalesce(F.array_except(window_dates, "heard"), window_dates)
    return (
        filter_stores(nodes)
        .join(observed_dates, "node_id", "left")
        .select("node_id", gap_dates.alias("gap_dates"))
        .withColumn("missing_days", F.size("gap_dates").cast("bigint"))
        .filter(F.col("missing_days") > 0)
    )


def explode_gap_dates(gaps: DataFrame) -> DataFrame:
    """Explode the output of ``find_gap_dates`` to one row per store and ``gap_date``."""
    return gaps.withColumn("gap_date", F.explode("gap_dates")).drop("gap_dates")


def top_gap_nodes(gaps: DataFrame, limit: int = 10) -> DataFrame:
    """Return the stores from ``find_gap_dates`` with the most missing days, in descending order."""
    sorted_gaps = gaps.orderBy(F.desc("missing_days"), "node_id")
    return sorted_gaps.limit(limit).select("node_id", "missing_days")


def coverage_gaps(
    events: DataFrame, nodes: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per store-day without events, flagging the ten stores with the most gaps."""
    gaps = materialize(find_gap_dates(events, nodes, policy))
    top_ten = top_gap_nodes(gaps, 10).select("node_id", F.lit(True).alias("in_top_ten"))
    flagged_gaps = gaps.join(F.broadcast(top_ten), "node_id", "left").fillna(False)
    return explode_gap_dates(flagged_gaps).select(
        "node_id", "gap_date", "missing_days", "in_top_ten"
    )


def snapshot_completeness(
    events: DataFrame, nodes: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count snapshots per open store-day, distinguishing blackouts from missed snapshots."""
    store_day_keys = ["node_id", "business_date"]
    daily_counts = (
        filter_timestamped(events)
        .groupBy("node_id", event_date().alias("business_date"))
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_type(SNAPSHOT)).alias("snapshots"),
        )
    )
    expected_snapshots = len(STOCK_COUNT_TIMES[STORE])
    status = (
        F.when(F.col("events") == 0, "blackout")
        .when(F.col("snapshots") < expected_snapshots, "short")
        .when(F.col("snapshots") == expected_snapshots, "complete")
        .otherwise("excess")
    )
    open_days = build_active_node_days(filter_stores(nodes), policy).select(
        *store_day_keys
    )
    return (
        open_days.join(daily_counts, store_day_keys, "left")
        .fillna(0)
        .withColumn("status", status)
    )


def fill_blackouts(
    events: DataFrame, nodes: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Infer one row per open store-day without events by forward-filling the last stock snapshot.

    Events are first aggregated by store-day, with all dates before the window collapsed into one,
    so each store contributes at most two rows per day of the window to the forward fill.
    """
    store_day_keys = ("node_id", "business_date")
    is_valid_snapshot = is_type(SNAPSHOT) & F.isnotnull("stock_on_hand")
    snapshot = F.when(is_valid_snapshot, F.struct("event_timestamp", "stock_on_hand"))
    clamped_date = F.greatest(
        event_date(), F.lit(policy.window_start - timedelta(days=1))
    )
    observed_days = (
        filter_timestamped(events)
        .withColumn("business_date", clamped_date)
        .filter(F.col("business_date") <= policy.window_end)
        .groupBy(sort_prefix(*store_day_keys), *store_day_keys)
        .agg(F.max(snapshot).alias("last_count"))
        .withColumn("heard_on", F.col("business_date"))
    )
    running_window = Window.partitionBy("node_id").orderBy("business_date")
    return (
        build_active_node_days(filter_stores(nodes), policy)
        .select(*store_day_keys)
        .unionByName(observed_days, allowMissingColumns=True)
        .withColumns(
            {
                name: F.max(name).over(running_window)
                for name in ("heard_on", "last_count")
            }
        )
        .filter(~F.col("heard_on").eqNullSafe(F.col("business_date")))
        .select(
            *store_day_keys,
            "last_count.stock_on_hand",
            F.col("last_count.event_timestamp").alias("carried_from"),
            F.lit("inferred").alias("source"),
        )
    )
