"""Detect scanner clock faults and late-arriving events, and correct timestamps where possible."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwarden.functions import clock
from stockwarden.functions.events import (
    format_date_key,
    is_type,
    session_day,
    session_key,
)
from stockwarden.functions.logic import (
    null_as_false,
    narrow_to_bigint,
    null_as_zero,
    all_not_null,
    widen_to_decimal,
)
from stockwarden.operators.ingest import filter_not_null, filter_timestamped
from stockwarden.operators.ordered import position, scan
from stockwarden.operators.skew import find_hot_keys, is_hot_key
from stockwarden.operators.traits import with_traits
from stockwarden.policy import DEFAULT_POLICY, Policy
from stockwarden.sources.scratch import materialize
from stockwarden.sources.sizes import repartition_by_keys
from stockwarden.vocabulary import RETURN, SALE, SHELF_KEYS

# Labels for the correction applied to a timestamp.
NO_CORRECTION = "none"
UTC_CORRECTION = "utc_to_ist_plus_5h30m"
DOUBLE_CONVERSION_CORRECTION = "minus_11h"

# No stock counts or sales occur before this hour.
_FIRST_TRADING_HOUR = 6


def in_dead_hours() -> Column:
    """Return whether the event time falls between midnight and the first trading hour."""
    return F.hour("event_timestamp") < _FIRST_TRADING_HOUR


def dead_hour_events(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Find overnight events from old firmware, which suggest a double time zone conversion."""
    firmware = devices.select("device_id", "old_firmware")
    night_events = with_traits(events.filter(in_dead_hours()), firmware)
    return night_events.filter("old_firmware").select(*events.columns)


def device_clock_profile(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute the share of each device's events timestamped at night and at exactly midnight.

    A clock set to UTC shifts morning events into the night; truncated timestamps fall on midnight.
    ``midnight_ratio`` is the device's midnight share divided by the fleet-wide share.
    """
    is_night = clock.clock_time("event_timestamp") < clock.UTC_OFFSET
    counts = materialize(
        filter_not_null(events, "device_id", "event_timestamp")
        .groupBy("device_id")
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_night).alias("night_events"),
            F.count_if(clock.in_first_second("event_timestamp")).alias(
                "midnight_events"
            ),
        )
    )
    fleet_share = counts.agg(F.sum("midnight_events") / F.sum("events")).scalar()
    midnight_share = F.col("midnight_events") / F.col("events")
    return with_traits(counts, devices.select("device_id", "dead_rtc")).select(
        "device_id",
        "dead_rtc",
        "events",
        "night_events",
        (F.col("night_events") / F.col("events")).alias("night_share"),
        "midnight_events",
        midnight_share.alias("midnight_share"),
        F.try_divide(midnight_share, fleet_share).alias("midnight_ratio"),
    )


def sessions_spanning_dates(events: DataFrame) -> DataFrame:
    """Find sessions spanning multiple dates, due to a clock offset or a return past midnight."""
    return (
        filter_not_null(events, "session_id", "event_timestamp")
        .withColumn("day", clock.event_date())
        .groupBy("session_id")
        .agg(
            F.count_distinct("day").alias("dates"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.count("*").alias("events"),
        )
        .filter(F.col("dates") > 1)
    )


def compare_session_keys(events: DataFrame) -> DataFrame:
    """Derive a session id from node, time and type, and flag whether the recorded id matches."""
    derived = events.withColumn("derived_session_id", session_key())
    return derived.withColumn(
        "matches", null_as_false(F.col("derived_session_id") == F.col("session_id"))
    )


def timestamp_bursts(events: DataFrame, threshold: int = 10) -> DataFrame:
    """Find device-timestamp pairs with more than ``threshold`` events, a sign of buffered uploads.

    Nearly every key is unique, so map-side aggregation would only waste task memory. It is used
    for hot keys only, to avoid shuffling all of a hot key's rows to a single task.
    """
    keys = ("device_id", "event_timestamp")
    timestamped = filter_not_null(events, *keys).select(*keys, "node_id")

    def aggregate_bursts(df: DataFrame) -> DataFrame:
        counts = F.count("*").alias("events"), F.count_distinct("node_id").alias(
            "nodes"
        )
        return df.groupBy(*keys).agg(*counts).filter(F.col("events") > threshold)

    if not (hot_keys := find_hot_keys(timestamped, keys)):
        return aggregate_bursts(repartition_by_keys(timestamped, *keys))
    non_skewed = repartition_by_keys(
        timestamped.filter(~is_hot_key(keys, hot_keys)), *keys
    )
    return aggregate_bursts(non_skewed).unionByName(
        aggregate_bursts(timestamped.filter(is_hot_key(keys, hot_keys)))
    )


def ingestion_delay() -> Column:
    """Return the interval from event time to arrival time."""
    return F.col("arrived_at") - F.col("event_timestamp")


def arrived_late(policy: Policy) -> Column:
    """Return whether the ingestion delay exceeds ``policy.extreme_lag_hours``."""
    return ingestion_delay() > timedelta(hours=policy.extreme_lag_hours)


def reported_late(policy: Policy) -> Column:
    """Return whether the event's reported lag exceeds the limit for daily metrics; never null."""
    return null_as_false(F.col("processing_lag_hours") > policy.late_lag_hours)


def is_future_dated() -> Column:
    """Return whether the event time is later than the arrival time."""
    return F.col("event_timestamp") > F.col("arrived_at")


def arrival_delay(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return late and future-dated events, adding ``status`` and ``delay_hours``."""
    return (
        filter_timestamped(events)
        .filter(arrived_late(policy) | is_future_dated())
        .withColumns(
            {
                "delay_hours": clock.interval_to_seconds(ingestion_delay()) / 3600,
                "status": F.when(is_future_dated(), "future").otherwise("late"),
            }
        )
    )


def as_known_at(events: DataFrame, cutoff: Column | None = None) -> DataFrame:
    """Compare each store's daily sales as of a cutoff with final totals that include late data.

    The cutoff defaults to midnight at the end of the event date.
    """
    if cutoff is None:
        cutoff = clock.midnight("event_timestamp") + timedelta(days=1)
    arrived_by_cutoff = F.col("arrived_at") <= cutoff
    units = widen_to_decimal("units_sold")
    known_units = null_as_zero(F.sum(F.when(arrived_by_cutoff, units)))
    final_units = null_as_zero(F.sum(units))
    return (
        filter_not_null(events.filter(is_type(SALE)), "node_id", "event_timestamp")
        .groupBy("node_id", clock.event_date().alias("event_date"))
        .agg(
            F.count_if(arrived_by_cutoff).alias("known_sales"),
            F.count("*").alias("final_sales"),
            narrow_to_bigint(known_units).alias("known_units"),
            narrow_to_bigint(final_units).alias("final_units"),
            narrow_to_bigint(final_units - known_units).alias("restated_units"),
        )
    )


def resequence_events(events: DataFrame) -> DataFrame:
    """Number each shelf's events by event time and arrival time, and flag out-of-order events."""
    event_columns = ("event_id", "event_timestamp", "arrived_at")
    shelf_events = events.filter(all_not_null(*SHELF_KEYS)).select(
        *SHELF_KEYS, *event_columns
    )
    hot_keys = find_hot_keys(shelf_events, SHELF_KEYS)
    event_order = ["event_timestamp", "event_id", "arrived_at"]
    sequenced = scan(
        filter_timestamped(shelf_events),
        SHELF_KEYS,
        event_order,
        {"event_seq": position()},
        hot=hot_keys,
    )
    arrival_order = ["arrived_at", "event_seq"]
    sequenced = scan(
        sequenced, SHELF_KEYS, arrival_order, {"arrival_seq": position()}, hot=hot_keys
    )
    out_of_sequence = (F.col("event_seq") != F.col("arrival_seq")).alias(
        "out_of_sequence"
    )
    return sequenced.select(
        *SHELF_KEYS, "event_seq", "arrival_seq", *event_columns, out_of_sequence
    )


def repair_device_clocks(
    events: DataFrame, devices: DataFrame, hot_keys: Sequence[int] | None = None
) -> DataFrame:
    """Correct time zone errors, keeping the raw timestamp and recording the ``correction``.

    Scanners with a dead RTC battery report every event in UTC. Old firmware sometimes adds the
    time zone offset twice, which shifts evening events into the early hours of the day after the
    session date. Returns are exempt from that rule because they can legitimately cross midnight.

    Use this instead of ``silver.correct_utc_drift``, never after it. Pass ``hot_keys`` if the hot
    device keys have already been computed.
    """
    event_time = F.col("event_timestamp")
    is_utc = F.col("dead_rtc") & F.isnotnull("event_timestamp")
    is_next_day = session_day() == format_date_key(F.date_sub(clock.event_date(), 1))
    is_double_converted = (
        F.col("old_firmware")
        & in_dead_hours()
        & ~null_as_false(is_type(RETURN))
        & is_next_day
    )
    correction = F.when(is_utc, UTC_CORRECTION).when(
        is_double_converted, DOUBLE_CONVERSION_CORRECTION
    )
    corrected_time = (
        F.when(F.col("correction") == UTC_CORRECTION, event_time + clock.UTC_OFFSET)
        .when(
            F.col("correction") == DOUBLE_CONVERSION_CORRECTION,
            event_time - 2 * clock.UTC_OFFSET,
        )
        .otherwise(event_time)
    )
    return (
        with_traits(
            events,
            devices.select("device_id", "dead_rtc", "old_firmware"),
            hot=hot_keys,
        )
        .select(
            *events.columns, correction.otherwise(NO_CORRECTION).alias("correction")
        )
        .withColumns(
            {"event_timestamp_raw": event_time, "event_timestamp": corrected_time}
        )
    )


def recover_event_times(
    flagged: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return events flagged as buffered or truncated, estimating their time as arrival minus lag.

    Both faults preserve the date, so an estimate is only accepted if it falls on that date. If it
    does not, or if the lag is null, negative or equal to ``policy.smeared_lag_hours``, the
    timestamp is left unchanged and ``recovered`` is false.
    """
    event_time, arrival_time, lag = map(
        F.col, ("event_timestamp", "arrived_at", "processing_lag_hours")
    )
    is_buffered = F.col("flag_batch_heartbeat")
    is_truncated = F.col("flag_midnight_rollover")
    lag_seconds = F.round(lag * 3600)
    # Longer lags would give an earlier date. Excluding them first prevents interval overflow.
    lag_in_range = lag_seconds <= clock.interval_to_seconds(
        arrival_time - clock.midnight(event_time)
    )
    is_valid_lag = (lag >= 0) & (lag != policy.smeared_lag_hours) & lag_in_range
    estimate = arrival_time - F.make_dt_interval(
        secs=F.when(is_valid_lag, lag_seconds).cast("decimal(18,6)")
    )
    is_recovered = null_as_false(estimate.cast("date") == clock.event_date())
    return flagged.filter(is_buffered | is_truncated).withColumns(
        {
            "fault": F.when(is_buffered, "batch_heartbeat").otherwise(
                "midnight_rollover"
            ),
            "event_timestamp_raw": event_time,
            "event_timestamp": F.when(is_recovered, estimate).otherwise(event_time),
            "recovered": is_recovered,
        }
    )
