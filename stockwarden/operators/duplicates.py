"""Detect, summarize and remove exact and near-duplicate events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwarden.functions.clock import interval_to_seconds
from stockwarden.functions.events import is_type
from stockwarden.functions.logic import null_as_zero, all_not_null
from stockwarden.operators.ordered import Measure, position, previous, scan
from stockwarden.operators.skew import find_hot_keys, is_hot_key
from stockwarden.policy import DEFAULT_POLICY, Policy
from stockwarden.sources.schemas import EVENTS
from stockwarden.vocabulary import SALE, SHELF_KEYS

# Events that match on the shelf key and these columns are duplicates, regardless of ID or type.
_EXACT_DUPLICATE_COLUMNS = ("event_timestamp", "units_sold")


def with_gap_to_previous(
    events: DataFrame,
    keys: Sequence[str],
    tiebreak_cols: Sequence[str] = (),
    hot: Sequence[int] | None = None,
    **extra_measures: Measure,
) -> DataFrame:
    """Add ``gap``, the interval since the group's previous event (null if either timestamp is null)."""
    measures = {"_previous_time": previous("event_timestamp"), **extra_measures}
    ordered = scan(events, keys, ["event_timestamp", *tiebreak_cols], measures, hot=hot)
    gap = F.col("event_timestamp") - F.col("_previous_time")
    return ordered.withColumn("gap", gap).drop("_previous_time")


def _is_within_echo_window(policy: Policy) -> Column:
    return F.col("gap") < timedelta(seconds=policy.echo_seconds)


def _is_same_timestamp() -> Column:
    return F.col("gap") == timedelta()


def subsecond_echoes(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return sales within ``echo_seconds`` of the shelf's previous sale, excluding timestamp ties."""
    output_cols = ("event_id", *SHELF_KEYS, "event_timestamp")
    sales = events.filter(is_type(SALE) & all_not_null(*SHELF_KEYS)).select(
        *output_cols
    )
    return (
        with_gap_to_previous(sales, SHELF_KEYS, ["event_id"])
        .filter(_is_within_echo_window(policy) & ~_is_same_timestamp())
        .select(*output_cols, interval_to_seconds(F.col("gap")).alias("gap_seconds"))
    )


def duplicate_census(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return a single-row summary of exact and near-duplicate counts."""
    duplicate_groups = (
        events.groupBy(*SHELF_KEYS, *_EXACT_DUPLICATE_COLUMNS)
        .count()
        .filter(F.col("count") > 1)
    )
    near_duplicates = subsecond_echoes(events, policy).select("gap_seconds")
    row_count = null_as_zero(F.sum("count"))
    group_count = F.count("count")
    return duplicate_groups.unionByName(near_duplicates, allowMissingColumns=True).agg(
        group_count.alias("duplicate_groups"),
        row_count.alias("duplicate_rows"),
        (row_count - group_count).alias("surplus_copies"),
        F.count("gap_seconds").alias("subsecond_echoes"),
    )


def session_duplicates(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Find sales repeated within a session. Repeats that are neither exact nor near may be valid."""
    keys = (*SHELF_KEYS, "session_id", "units_sold")
    sales = events.filter(is_type(SALE) & all_not_null(*keys)).select(
        *keys, "event_timestamp"
    )

    def count_duplicates(df: DataFrame, hot: Sequence[int] = ()) -> DataFrame:
        return (
            with_gap_to_previous(df, keys, hot=hot)
            .groupBy(*keys)
            .agg(
                F.count("*").alias("copies"),
                F.count_if(_is_same_timestamp()).alias("exact_repeats"),
                F.count_if(
                    _is_within_echo_window(policy) & ~_is_same_timestamp()
                ).alias("near_repeats"),
            )
            .filter(F.col("copies") > 1)
        )

    if not (hot := find_hot_keys(sales, keys)):
        return count_duplicates(sales)
    # Process hot keys separately so the remaining sales are aggregated without a second shuffle.
    is_hot = is_hot_key(keys, hot)
    return count_duplicates(sales.filter(~is_hot)).unionByName(
        count_duplicates(sales.filter(is_hot), hot)
    )


def mark_duplicates(
    events: DataFrame, policy: Policy = DEFAULT_POLICY, hot: Sequence[int] | None = None
) -> DataFrame:
    """Add a ``duplicate`` column: ``exact``, ``near``, or null for rows to keep.

    The earliest arrival is kept. Each row is compared with the previous row, even if that is
    itself a near duplicate, so a chain of retries collapses to one row. Rows with a null timestamp
    are always kept. ``hot`` accepts precomputed hot shelf keys.
    """
    tiebreak_cols = [
        name for name in EVENTS if name not in (*SHELF_KEYS, "event_timestamp")
    ]
    ordered = with_gap_to_previous(
        events,
        SHELF_KEYS,
        ["arrived_at", *tiebreak_cols],
        hot,
        copy_number=position(by=_EXACT_DUPLICATE_COLUMNS),
    )
    is_exact_duplicate = F.isnotnull("event_timestamp") & (F.col("copy_number") > 1)
    duplicate_kind = F.when(is_exact_duplicate, "exact").when(
        _is_within_echo_window(policy), "near"
    )
    return ordered.select(*events.columns, duplicate_kind.alias("duplicate"))


def drop_marked_duplicates(
    marked: DataFrame, kinds: Sequence[str] = ("exact", "near")
) -> DataFrame:
    """Remove the given kinds of duplicates from the output of ``mark_duplicates``."""
    return marked.filter(F.isnull("duplicate") | ~F.col("duplicate").isin(*kinds)).drop(
        "duplicate"
    )


def dropped_copies(marked: DataFrame) -> DataFrame:
    """Return a single-row count of the rows ``drop_marked_duplicates`` removes and keeps."""
    return marked.agg(
        F.count_if(F.col("duplicate") == "exact").alias("exact_copies"),
        F.count_if(F.col("duplicate") == "near").alias("near_copies"),
        F.count_if(F.isnull("duplicate")).alias("kept"),
    )
