"""Data quality flags for events.

A rule maps a policy to a boolean column, and its function name becomes the flag column name.
``EVENT_FLAGS`` drives the bronze table, its roll-up and the ingestion log. Besides event columns,
rules may read product traits and columns from ``with_clock_traits`` and ``with_duplicate_metrics``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwarden.functions import clock
from stockwarden.functions.events import is_type
from stockwarden.functions.logic import null_as_false, null_as_zero, all_not_null
from stockwarden.operators.ordered import Measure, previous, scan, total
from stockwarden.operators.skew import join_lookup
from stockwarden.operators.statistics import compute_medians
from stockwarden.operators.traits import with_traits
from stockwarden.policy import DEFAULT_POLICY, Policy
from stockwarden.sources.scratch import materialize
from stockwarden.vocabulary import DELIVERY, LATERAL, RETURN, SALE, SHELF_KEYS

Rule = Callable[[Policy], Column]

# Events can only be duplicates if they share these keys.
DEDUP_KEYS = (*SHELF_KEYS, "event_type")


def flag_utc_drift(policy: Policy) -> Column:
    """Flag events dated before the business window by a scanner with a dead RTC battery."""
    return F.col("dead_rtc") & clock.before_window("event_timestamp", policy)


def flag_future_timestamp(policy: Policy) -> Column:
    """Flag events dated after the business window."""
    return clock.is_after_window("event_timestamp", policy)


def flag_batch_heartbeat(policy: Policy) -> Column:
    """Flag buffered events that a slow scanner timestamped in the last second of the day."""
    return F.col("slow") & clock.in_last_second("event_timestamp")


def flag_midnight_rollover(policy: Policy) -> Column:
    """Flag timestamps truncated to midnight by old firmware."""
    return F.col("old_firmware") & clock.in_first_second("event_timestamp")


def flag_lag_smear(policy: Policy) -> Column:
    """Flag processing lags equal to the constant that a stuck scanner reports."""
    return F.col("processing_lag_hours") == policy.smeared_lag_hours


def flag_extreme_lag(policy: Policy) -> Column:
    """Flag processing lags above the threshold for a healthy upload, regardless of cause."""
    return F.col("processing_lag_hours") > policy.extreme_lag_hours


def flag_schema_poison_units(policy: Policy) -> Column:
    """Flag raw quantities that contain the word "units"."""
    return _is_malformed(
        "units_sold", F.col("units_sold_raw").rlike("(?i)units"), policy
    )


def flag_decimal_separator(policy: Policy) -> Column:
    """Flag raw processing lags that use a decimal comma."""
    has_comma = F.col("processing_lag_hours_raw").contains(",")
    return _is_malformed("processing_lag_hours", has_comma, policy)


def _is_malformed(parsed_col: str, has_bad_format: Column, policy: Policy) -> Column:
    return (
        has_bad_format
        if policy.flag_repaired_text
        else has_bad_format & F.isnull(parsed_col)
    )


def flag_null_rto_reason(policy: Policy) -> Column:
    """Flag returns with a positive quantity and no return reason."""
    return is_type(RETURN) & (F.col("units_rto") > 0) & F.isnull("rto_reason")


def flag_uom_mismatch(policy: Policy) -> Column:
    """Flag deliveries reported by email that are so small they were probably counted in cases."""
    too_small = F.col("units_transferred") < policy.smallest_delivery
    return is_type(DELIVERY) & F.col("email_manual") & too_small


def flag_ghost_inventory(policy: Policy) -> Column:
    """Flag sales that exceed stock on hand by more than the allowed margin."""
    max_plausible_units = (
        null_as_zero("stock_on_hand").cast("bigint") + policy.ghost_margin
    )
    return is_type(SALE) & (null_as_zero("units_sold") > max_plausible_units)


def flag_exact_duplicate(policy: Policy) -> Column:
    """Flag every event in a group of exact duplicates, including the first."""
    return F.col("group_size") > 1


def flag_near_duplicate(policy: Policy) -> Column:
    """Flag retries: events within ``echo_seconds`` of the previous one for that shelf and type."""
    return F.col("gap_seconds") < policy.echo_seconds


def flag_reverse_logistics_void(policy: Policy) -> Column:
    """Flag large returns that leave stock near zero, indicating the goods were never restocked."""
    is_large_return = F.col("units_rto") >= policy.void_return_units
    return (
        is_type(RETURN)
        & is_large_return
        & (F.col("stock_on_hand") <= policy.void_return_stock)
    )


def flag_lateral_orphan(policy: Policy) -> Column:
    """Flag store-to-store transfers with no source node, which inflate total stock."""
    return is_type(LATERAL) & (F.col("source_node") == policy.missing_source)


def flag_negative_stock(policy: Policy) -> Column:
    """Flag events with negative stock on hand."""
    return F.col("stock_on_hand") < 0


def flag_gst_drift(policy: Policy) -> Column:
    """Flag sales of XML suppliers' products far enough above the shelf median to imply added GST."""
    is_inflated = (
        F.col("units_sold") > F.col("median_units_sold") * policy.tax_suspicion_factor
    )
    return is_tax_prone() & is_inflated


def flag_sku_migration(policy: Policy) -> Column:
    """Flag events that use a retired product ID."""
    return F.col("product_id").isin(list(policy.product_aliases))


def flag_fat_finger(policy: Policy) -> Column:
    """Flag quantities equal to the value produced by a stuck key."""
    return F.col("units_sold") == policy.fat_finger_units


def flag_late_arriving(policy: Policy) -> Column:
    """Flag events that a slow scanner buffered for two to three days."""
    return F.col("slow") & _was_buffered(policy)


def _was_buffered(policy: Policy) -> Column:
    return F.col("processing_lag_hours").between(
        policy.late_lag_hours, policy.longest_buffer_hours
    )


def flag_out_of_order(policy: Policy) -> Column:
    """Return false (reserved). Not detectable per row; see ``stock_checks.out_of_order_events``."""
    return F.lit(False)


EVENT_FLAGS: tuple[Rule, ...] = (
    flag_utc_drift,
    flag_future_timestamp,
    flag_batch_heartbeat,
    flag_midnight_rollover,
    flag_lag_smear,
    flag_extreme_lag,
    flag_schema_poison_units,
    flag_decimal_separator,
    flag_null_rto_reason,
    flag_uom_mismatch,
    flag_ghost_inventory,
    flag_exact_duplicate,
    flag_near_duplicate,
    flag_reverse_logistics_void,
    flag_lateral_orphan,
    flag_negative_stock,
    flag_gst_drift,
    flag_sku_migration,
    flag_fat_finger,
    flag_late_arriving,
    flag_out_of_order,
)

TEMPORAL_FLAGS = (
    flag_utc_drift,
    flag_future_timestamp,
    flag_batch_heartbeat,
    flag_midnight_rollover,
    flag_lag_smear,
    flag_extreme_lag,
    flag_late_arriving,
)
STRUCTURAL_FLAGS = (
    flag_schema_poison_units,
    flag_decimal_separator,
    flag_null_rto_reason,
    flag_uom_mismatch,
)
OPERATIONAL_FLAGS = (
    flag_ghost_inventory,
    flag_reverse_logistics_void,
    flag_lateral_orphan,
    flag_negative_stock,
)
DUPLICATE_FLAGS = (flag_exact_duplicate, flag_near_duplicate)
MARKET_FLAGS = (flag_gst_drift, flag_sku_migration, flag_fat_finger)


def names(rules: Iterable[Rule]) -> list[str]:
    """Return the flag column names for the given rules."""
    return [rule.__name__ for rule in rules]


def with_flags(
    df: DataFrame, rules: Iterable[Rule], policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add one boolean column per rule, treating null results as false."""
    return df.withColumns(
        {rule.__name__: null_as_false(rule(policy)) for rule in rules}
    )


def encode_flag_bits(rules: Iterable[Rule], policy: Policy = DEFAULT_POLICY) -> Column:
    """Encode event flags as a bitmask, which is cheap to shuffle, test and count."""
    bits = (
        F.when(rule(policy), 1 << EVENT_FLAGS.index(rule)).otherwise(0)
        for rule in rules
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def decode_flag_bits(bitmask_col: str) -> dict[str, Column]:
    """Decode an ``encode_flag_bits`` bitmask into boolean columns keyed by flag name."""
    return {
        name: F.bit_get(bitmask_col, F.lit(i)) == 1
        for i, name in enumerate(names(EVENT_FLAGS))
    }


def roll_up_flags(df: DataFrame, bitmask_col: str) -> DataFrame:
    """Replace the flag bitmask with one column per flag, plus ``any_flag`` and ``flag_count``."""
    summary_cols = {
        "any_flag": F.col(bitmask_col) != 0,
        "flag_count": F.bit_count(bitmask_col),
    }
    return df.withColumns(decode_flag_bits(bitmask_col) | summary_cols).drop(
        bitmask_col
    )


def with_clock_traits(
    events: DataFrame,
    devices: DataFrame,
    policy: Policy,
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Join device traits to the few events whose timestamp or lag needs them for a temporal flag."""
    needs_traits = (
        clock.before_window("event_timestamp", policy)
        | clock.in_first_second("event_timestamp")
        | clock.in_last_second("event_timestamp")
        | _was_buffered(policy)
    )
    traits = devices.select("device_id", "dead_rtc", "old_firmware", "slow")
    return with_traits(events, traits, only=needs_traits, hot=hot)


def with_temporal_flags(
    events: DataFrame, devices: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add flags for clock errors and processing delays."""
    return with_flags(
        with_clock_traits(events, devices, policy), TEMPORAL_FLAGS, policy
    )


def with_duplicate_metrics(
    events: DataFrame,
    tiebreak_cols: Sequence[str] = (),
    hot: Sequence[int] | None = None,
    **extra_measures: Measure,
) -> DataFrame:
    """Add duplicate detection metrics, partitioned by shelf and event type.

    ``gap_seconds`` is the time since the previous event, and ``group_size`` counts events with the
    same timestamp and quantity. ``tiebreak_cols`` determines which duplicate sorts first. Any
    ``extra_measures`` are computed in the same shuffle.
    """
    order_cols = list(
        dict.fromkeys(("event_timestamp", "event_id", "units_sold", *tiebreak_cols))
    )
    measures = {
        "_previous_time": previous("event_timestamp"),
        **extra_measures,
        "group_size": total(F.lit(1), by=["event_timestamp", "units_sold"]),
    }
    with_metrics = scan(events, DEDUP_KEYS, order_cols, measures, hot=hot)
    gap = clock.interval_to_seconds(F.col("event_timestamp") - F.col("_previous_time"))
    return with_metrics.withColumn("gap_seconds", gap).drop("_previous_time")


def is_tax_prone() -> Column:
    """Return whether the event is a sale of an XML supplier's product. Requires product traits."""
    return is_type(SALE) & F.col("sftp_xml")


def median_units(events: DataFrame) -> DataFrame:
    """Compute the exact median units sold per shelf, including duplicates and outliers."""
    sales = events.filter(is_type(SALE) & all_not_null(*SHELF_KEYS))
    return compute_medians(sales, SHELF_KEYS, "units_sold", "median_units_sold")


def with_tax_medians(
    events: DataFrame, stored_medians: DataFrame | None = None
) -> DataFrame:
    """Add ``median_units_sold`` to sales matching ``is_tax_prone``. Requires product traits.

    Medians are computed from ``events`` unless ``stored_medians`` is provided.
    """
    medians = (
        materialize(median_units(events.filter(is_tax_prone())))
        if stored_medians is None
        else stored_medians
    )
    return join_lookup(events, medians, SHELF_KEYS, only=is_tax_prone())
