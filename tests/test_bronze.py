"""Boundary tests for the bronze data quality flags, using synthetic corrupted values."""

from __future__ import annotations

import hashlib
import re
from datetime import date

import pytest

from stockwarden import Policy
from stockwarden.operators import bronze, ingest, root_cause, silver
from stockwarden.operators.traits import device_traits, build_product_traits
from stockwarden.plans import detection
from stockwarden.plans.inputs import Inputs
from stockwarden.sources.schemas import TABLES
from tests.support import parse_datetime, create_df, get_physical_plan, values

SCANNERS = [
    {"device_id": "DEAD", "assigned_node_id": "DS_A", "battery_backed_rtc": False},
    {"device_id": "DEAD", "assigned_node_id": "DS_B", "battery_backed_rtc": True},
    {"device_id": "OLD", "assigned_node_id": "DS_A", "firmware_version": "v1.1.0"},
    {"device_id": "SLOW", "assigned_node_id": "DS_A", "avg_sync_latency_ms": 501},
    {"device_id": "BRISK", "assigned_node_id": "DS_A", "avg_sync_latency_ms": 500},
]
FEED_FORMATS = {"EMAIL": "email_manual", "XML": "SFTP_XML"}
DELIVERY_EVENT = {"event_type": "inbound_transfer", "product_id": "EMAIL"}
RETURN_EVENT = {"event_type": "rto_return", "rto_reason": "damaged"}


def build_trait_dfs(spark, policy):
    products = [{"product_id": name, "supplier_id": name} for name in FEED_FORMATS]
    suppliers = [
        {"supplier_id": name, "edi_format": edi} for name, edi in FEED_FORMATS.items()
    ]
    return (
        device_traits(create_df(spark, TABLES["dim_scanner"], SCANNERS), policy),
        build_product_traits(
            create_df(spark, TABLES["dim_product"], products),
            create_df(spark, TABLES["dim_supplier"], suppliers),
            policy,
        ),
    )


def create_typed_events(spark, rows):
    """Create typed events from per-row overrides, defaulting to valid sales one minute apart."""
    raw_events = [
        {
            "event_id": f"E{index:02}",
            "event_type": "customer_fulfillment",
            "event_timestamp": f"2026-01-05 12:{index:02}:00",
            "node_id": "DS_A",
            "product_id": "P",
            "units_sold": "1",
            "stock_on_hand": "10",
            "processing_lag_hours": "1",
            **row,
        }
        for index, row in enumerate(rows)
    ]
    return ingest.cast_events(create_df(spark, TABLES["raw_events"], raw_events))


def build_bronze_events(spark, rows, policy=Policy()):
    lineage = ingest.Lineage("feed")
    return bronze.bronze_events(
        create_typed_events(spark, rows),
        *build_trait_dfs(spark, policy),
        lineage,
        policy,
    )


def collect_raised_flags(df):
    return [
        " ".join(
            flag.removeprefix("flag_") for flag in bronze.FLAG_COLUMNS if row[flag]
        )
        for row in df.orderBy("event_id", "flag_count").collect()
    ]


SINGLE_ROW_CASES = [
    ({"device_id": "DEAD", "event_timestamp": "2025-11-30 23:59:59"}, "utc_drift"),
    ({"device_id": "DEAD", "event_timestamp": "2025-12-01 00:00:00"}, ""),
    ({"event_timestamp": "2026-06-30 23:59:59", "node_id": "DS_B"}, ""),
    ({"event_timestamp": "2026-06-30 23:59:59.001"}, "future_timestamp"),
    (
        {"device_id": "SLOW", "event_timestamp": "2026-01-01 23:59:59.9"},
        "batch_heartbeat",
    ),
    ({"device_id": "BRISK", "event_timestamp": "2026-01-02 23:59:59"}, ""),
    ({"device_id": "OLD", "event_timestamp": "2026-01-04"}, "midnight_rollover"),
    ({"device_id": "OLD", "event_timestamp": "2026-01-05 00:00:01"}, ""),
    ({"processing_lag_hours": "155,5"}, "lag_smear extreme_lag decimal_separator"),
    ({"device_id": "SLOW", "processing_lag_hours": "24"}, ""),
    ({"device_id": "SLOW", "processing_lag_hours": "48"}, "extreme_lag late_arriving"),
    ({"device_id": "SLOW", "processing_lag_hours": "72"}, "extreme_lag late_arriving"),
    ({"device_id": "SLOW", "processing_lag_hours": "72.01"}, "extreme_lag"),
    ({"units_sold": "2 Units"}, "schema_poison_units"),
    ({**RETURN_EVENT, "units_rto": "1", "rto_reason": None}, "null_rto_reason"),
    ({**RETURN_EVENT, "units_rto": "1", "rto_reason": ""}, ""),
    ({**RETURN_EVENT, "units_rto": "0", "rto_reason": None}, ""),
    ({**DELIVERY_EVENT, "units_transferred": "9"}, "uom_mismatch"),
    ({**DELIVERY_EVENT, "units_transferred": "10"}, ""),
    ({**DELIVERY_EVENT, "units_transferred": None}, ""),
    ({"units_sold": "510"}, ""),
    ({"units_sold": "511"}, "ghost_inventory"),
    ({"units_sold": "600", "stock_on_hand": "2147483647"}, ""),
    (
        {**RETURN_EVENT, "units_rto": "100", "stock_on_hand": "5"},
        "reverse_logistics_void",
    ),
    ({**RETURN_EVENT, "units_rto": "99", "stock_on_hand": "5"}, ""),
    ({**RETURN_EVENT, "units_rto": "100", "stock_on_hand": "6"}, ""),
    ({**RETURN_EVENT, "units_rto": "100", "stock_on_hand": None}, ""),
    (
        {"event_type": "lateral_transfer", "source_node": "MISSING_SOURCE"},
        "lateral_orphan",
    ),
    ({"event_type": None, "stock_on_hand": "-1"}, "negative_stock"),
    ({"product_id": "PROD_001_OLD_SKU"}, "sku_migration"),
    ({"event_type": "snapshot", "units_sold": "999999"}, "fat_finger"),
    ({"event_timestamp": None, "units_sold": None, "processing_lag_hours": None}, ""),
]


def test_row_level_flags(spark):
    rows, expected = zip(*SINGLE_ROW_CASES)
    assert collect_raised_flags(build_bronze_events(spark, rows)) == list(expected)


def test_flags_both_duplicates_as_exact_and_only_second_as_near(spark):
    event = {"event_id": "SAME", "event_timestamp": "2026-01-05 12:00:00"}
    assert collect_raised_flags(build_bronze_events(spark, [event, event])) == [
        "exact_duplicate",
        "exact_duplicate near_duplicate",
    ]


def test_near_duplicate_interval_is_measured_from_previous_row(spark):
    seconds = ("00", "00.6", "01.2", "02.2")
    bronze_df = build_bronze_events(
        spark, [{"event_timestamp": f"2026-01-05 12:00:{second}"} for second in seconds]
    )
    assert values(bronze_df, "flag_near_duplicate") == [False, True, True, False]


TAX_EVENTS = [
    {"product_id": "XML", "units_sold": units}
    for units in ("100",) * 3 + ("110", "111")
]


def test_flags_gst_drift_over_ten_percent_above_median(spark):
    assert collect_raised_flags(build_bronze_events(spark, TAX_EVENTS)) == [
        "",
        "",
        "",
        "",
        "gst_drift",
    ]


def test_strict_policy_flags_only_unparseable_text_and_lowercase_formats(spark):
    malformed_rows = [
        {"units_sold": "12 Units"},
        {"units_sold": "many units"},
        {"processing_lag_hours": "0,75"},
        {"processing_lag_hours": "1.234,56"},
    ]
    strict_policy = Policy(flag_repaired_text=False, ignore_format_case=False)
    flags = collect_raised_flags(
        build_bronze_events(spark, malformed_rows + TAX_EVENTS, strict_policy)
    )
    assert flags == ["", "schema_poison_units", "", "decimal_separator"] + [""] * len(
        TAX_EVENTS
    )


def test_policy_overrides_date_window_and_thresholds(spark):
    policy = Policy(window_end=date(2026, 1, 4), ghost_margin=0, product_aliases={})
    bronze_df = build_bronze_events(
        spark, [{"units_sold": "11", "product_id": "PROD_001_OLD_SKU"}], policy
    )
    assert collect_raised_flags(bronze_df) == ["future_timestamp ghost_inventory"]


def test_rejects_only_unidentifiable_rows(spark):
    rows = [
        {"node_id": node_id}
        for node_id in ("DSX9", "MH\n", None, "DS", "ds_1", " DS_1", "")
    ]
    rows.append({"event_id": None, "node_id": None, "event_timestamp": "garbled"})
    events_df = create_typed_events(spark, rows)
    assert values(ingest.accept_events(events_df), "node_id") == ["DSX9", "MH\n", None]
    reasons = values(
        ingest.get_rejected_events(events_df, ingest.Lineage("feed")),
        "rejection_reason",
    )
    assert reasons == ["invalid_event_type"] + ["invalid_node_id"] * 4


def test_row_hash_and_lineage(spark):
    event = {"product_id": None, "event_timestamp": "2026-01-05T10:20:30.250"}
    (row,) = build_bronze_events(spark, [event]).collect()
    assert (
        row.row_hash
        == hashlib.md5(b"E00|DS_A||2026-01-05 10:20:30.25").hexdigest()[:16]
    )
    assert row.source_file == "feed" and row.ingested_at is not None


def test_silver_corrects_drift_and_imputes_only_smeared_lags(spark):
    rows = [{"processing_lag_hours": lag} for lag in ("1", "3", "60", "155.5")]
    rows.append(
        {
            "node_id": "DS_B",
            "device_id": "DEAD",
            "event_timestamp": "2025-11-30 23:00:00",
            "processing_lag_hours": "155.5",
        }
    )
    *_, drifted_row = silver_rows = (
        silver.silver_events(build_bronze_events(spark, rows))
        .orderBy("event_id")
        .collect()
    )
    assert [row.processing_lag_hours for row in silver_rows] == [1, 3, 60, 2, 1.5]
    assert drifted_row.event_timestamp == parse_datetime("2025-12-01 04:30")
    assert drifted_row.event_timestamp_raw == parse_datetime("2025-11-30 23:00")


def test_flag_month_uses_other_months_for_near_duplicates_and_medians(spark):
    rows = [
        {"event_timestamp": "2026-05-31 23:59:59.5"},
        {"event_timestamp": "2026-06-01 00:00:00.2"},
        {"product_id": "XML", "units_sold": "50", "event_timestamp": "2026-06-09"},
        *[{"product_id": "XML"}] * 2,
    ]
    june_df = root_cause.flag_month(
        create_typed_events(spark, rows),
        *build_trait_dfs(spark, Policy()),
        date(2026, 6, 30),
    )
    assert collect_raised_flags(june_df) == ["near_duplicate", "gst_drift"]


def test_bronze_scans_and_shuffles_raw_events_once(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    lineage = inputs.lineage("raw_events")
    plan = get_physical_plan(
        bronze.bronze_events(inputs.events, inputs.devices, inputs.formats, lineage)
    )
    assert len(re.findall(r"FileScan parquet \[event_id", plan)) == 1
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == [
        "node_id",
        "device_id",
    ]


@pytest.mark.parametrize("job", [detection.as_known_at, detection.subsecond_echoes])
def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, job):
    (scan,) = re.findall(
        r"FileScan parquet .*", get_physical_plan(job(spark, small_dir))
    )
    assert "EqualTo(event_type,customer_fulfillment)" in scan
    assert "session_id" not in scan and "rto_reason" not in scan
