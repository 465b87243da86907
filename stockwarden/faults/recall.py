"""Measure the recall and precision of flags and detectors against known injected faults."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwarden.faults.catalogue import FLAG_BY_MODE, fault_catalogue
from stockwarden.faults.drill import FaultInjector, to_raw_events, is_injected
from stockwarden.functions.clock import event_date
from stockwarden.functions.logic import null_as_false
from stockwarden.operators.bronze import flag_events
from stockwarden.operators.clocks import in_dead_hours
from stockwarden.operators.coverage import observed_dates, snapshot_completeness
from stockwarden.operators.demand import count_daily_sales, masked_spike_days
from stockwarden.operators.ingest import accept_events, cast_events
from stockwarden.operators.nodes import flag_city_corrupt
from stockwarden.operators.repairs import round_precision
from stockwarden.operators.stock_checks import ghost_sales, out_of_order_events
from stockwarden.policy import DEFAULT_POLICY, Policy
from stockwarden.sources.schemas import EVENTS
from stockwarden.sources.scratch import materialize
from stockwarden.vocabulary import SALE


def detection_recall(
    injector: FaultInjector,
    clean: DataFrame,
    cities: DataFrame,
    devices: DataFrame,
    formats: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return one row of detector metrics per mode of a full fault injection run.

    Detectors read only the corrupted raw data. ``unit`` is the grain of the counts. ``injected``
    units still in the feed are either ``caught`` or ``missed``. ``false_alarms`` counts false
    positives for this mode, though those units may have a different fault.
    """
    ground_truth = (
        injector.was_hit(mode).alias(f"has_{mode}") for mode in injector.modes
    )
    raw_events = to_raw_events(injector.live).select(
        *EVENTS,
        F.col("old_firmware").alias("on_old_firmware"),
        null_as_false(is_injected(13) & (F.col("copied_by") == 0)).alias("has_copy"),
        *ground_truth,
    )
    events = accept_events(cast_events(materialize(raw_events)))
    scores = (
        _score_events(flag_events(events, devices, formats, policy)),
        cities.agg(
            *_build_metric_columns(
                9, "flag_city_corrupt", "node", "corrupted", flag_city_corrupt(policy)
            )
        ),
        _score_blackouts(injector, clean, events, cities, policy),
        _score_masking(injector, clean, events, policy),
        _score_sales(12, "ghost_sales", events, ghost_sales(events, policy)),
        _score_sales(25, "out_of_order_events", events, out_of_order_events(events)),
    )
    true_positives = F.col("caught")
    return (
        fault_catalogue(clean.sparkSession)
        .drop("silver_fix")
        .join(reduce(DataFrame.unionByName, scores), "mode")
        .withColumn("recall", F.try_divide(true_positives, "injected"))
        .withColumn(
            "precision",
            F.try_divide(true_positives, true_positives + F.col("false_alarms")),
        )
        .orderBy("mode")
    )


def _build_metric_columns(
    mode: int, detector: str, unit: str, injected: str | Column, detected: str | Column
) -> list[Column]:
    injected = null_as_false(injected)
    detected = null_as_false(detected)
    return [
        F.lit(mode).alias("mode"),
        F.lit(detector).alias("detector"),
        F.lit(unit).alias("unit"),
        F.count_if(injected).alias("injected"),
        F.count_if(injected & detected).alias("caught"),
        F.count_if(injected & ~detected).alias("missed"),
        F.count_if(~injected & detected).alias("false_alarms"),
    ]


def _score_events(bronze: DataFrame) -> DataFrame:
    """Score all modes with an event-level detector in a single pass."""
    detectors = {mode: (flag, F.col(flag)) for mode, flag in FLAG_BY_MODE.items()} | {
        2: ("dead_hour_events", F.col("on_old_firmware") & in_dead_hours()),
        21: ("round_lags", F.col("precision_rounded")),
    }
    # The flag marks only extreme ghost sales, so score ghost_sales, which returns them all.
    del detectors[12]
    injected = {mode: F.col(f"has_{mode}") for mode in detectors}
    # An exact duplicate is indistinguishable from its original, so both count as injected.
    injected[13] |= F.col("has_copy")
    mode_metrics = (
        F.struct(*_build_metric_columns(mode, name, "event", injected[mode], detected))
        for mode, (name, detected) in detectors.items()
    )
    rounded = round_precision(bronze, "processing_lag_hours")
    return rounded.agg(F.array(*mode_metrics).alias("lines")).select(F.inline("lines"))


def _get_dropped_units(
    injector: FaultInjector, mode: int, *key_columns: str | Column
) -> DataFrame:
    dropped_rows = injector.rows.filter(F.col("dropped_by") == mode)
    return (
        dropped_rows.select(*key_columns)
        .distinct()
        .withColumn("lost_rows", F.lit(True))
    )


def _score_blackouts(
    injector: FaultInjector,
    clean: DataFrame,
    events: DataFrame,
    nodes: DataFrame,
    policy: Policy,
) -> DataFrame:
    """Score blackout detection on the clean log's store-days, as it may not span the window."""
    store_day = ("node_id", event_date().alias("business_date"))
    join_keys = ["node_id", "business_date"]
    is_blackout = F.col("status") == "blackout"
    return (
        clean.select(*store_day)
        .distinct()
        .join(_get_dropped_units(injector, 15, *store_day), join_keys, "full")
        .join(snapshot_completeness(events, nodes, policy), join_keys, "left")
        .agg(
            *_build_metric_columns(
                15, "snapshot_completeness", "store_day", "lost_rows", is_blackout
            )
        )
    )


def _score_masking(
    injector: FaultInjector, clean: DataFrame, events: DataFrame, policy: Policy
) -> DataFrame:
    """Score spike masking on all clean log dates, so normal low-sales days are false positives."""
    dates = observed_dates(clean).toDF("spike_date")
    return (
        masked_spike_days(count_daily_sales(events), dates, policy)
        .join(
            _get_dropped_units(injector, 23, event_date().alias("spike_date")),
            "spike_date",
            "full",
        )
        .agg(
            *_build_metric_columns(
                23, "masked_spike_days", "day", "lost_rows", "masked"
            )
        )
    )


def _score_sales(
    mode: int, detector: str, events: DataFrame, detections: DataFrame
) -> DataFrame:
    faulty_sales = events.filter(F.col(f"has_{mode}") & (F.col("event_type") == SALE))
    injected_ids = faulty_sales.select(
        "event_id", F.lit(True).alias("faulty")
    ).distinct()
    detected_ids = detections.select(
        "event_id", F.lit(True).alias("reported")
    ).distinct()
    joined = injected_ids.join(detected_ids, "event_id", "full")
    return joined.agg(
        *_build_metric_columns(mode, detector, "sale", "faulty", "reported")
    )
