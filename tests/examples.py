"""Small job inputs with hand-computed expected results. All data is synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import date
from typing import NamedTuple

from stockwarden.vocabulary import DELIVERY, LATERAL, RETURN, SALE, SNAPSHOT
from tests.support import parse_datetime

LARGEST, SMALLEST = 2**63 - 1, -(2**63)


class Example(NamedTuple):
    """A job's input tables and the expected values of SQL expressions over its output."""

    job: str
    tables: dict[str, list[dict]]
    shown: str
    expected: list[tuple]
    where: str = "true"


def make_event(
    event_id, kind=SALE, time="2026-06-10 12:00:00", node="DS_A", product="P", **fields
):
    """Build a raw event row. The arrival time, ``arrived``, defaults to 13:00 on 10 June."""
    column_aliases = {
        "sold": "units_sold",
        "rto": "units_rto",
        "moved": "units_transferred",
        "stock": "stock_on_hand",
        "lag": "processing_lag_hours",
        "device": "device_id",
    }
    arrival = parse_datetime(fields.pop("arrived", "2026-06-10 13:00"))
    row = {
        "event_id": event_id,
        "event_type": kind,
        "event_timestamp": time,
        "arrived_at": arrival,
    }
    overrides = {
        column_aliases.get(name, name): str(value) for name, value in fields.items()
    }
    return {**row, "node_id": node, "product_id": product, **overrides}


def noon_on(day):
    return f"2026-06-{day:02} 12:00:00"


def timestamp_at(time):
    return f"2026-06-10 {time}"


def make_node(node_id, parent=None, **fields):
    node_type = {"DS": "darkstore", "RH": "regional_hub", "MH": "mother_hub"}[
        node_id.strip()[:2]
    ]
    return {
        **{
            "node_id": node_id,
            "node_type": node_type,
            "node_name": "n",
            "parent_node_id": parent,
        },
        **{
            "city": "Pune",
            "zone_type": "warehouse",
            "tier": "tier_1",
            "lat": 20.0,
            "lon": 75.0,
        },
        **{
            "capacity_units": 1000,
            "capacity_cold_units": 200,
            "capacity_beverage_units": 300,
        },
        **{"capacity_dry_units": 500, "operational_since": date(2025, 12, 1), **fields},
    }


def stringify_rows(rows):
    return [
        {name: str(value) for name, value in row.items() if value is not None}
        for row in rows
    ]


def make_scanner(device, node_id="DS_A", **fields):
    return {
        **{
            "device_id": device,
            "assigned_node_id": node_id,
            "firmware_version": "v2.0.1",
        },
        **{
            "scanner_zone": "inbound",
            "chaos_affinity": "utc_drift",
            "battery_backed_rtc": True,
        },
        **{"avg_sync_latency_ms": 399, "is_degraded": False, "failure_count_30d": 0},
        **{
            "firmware_release_date": date(2025, 1, 1),
            "last_calibrated": date(2025, 12, 1),
        },
        **fields,
    }


def make_product(product_id, **fields):
    return {
        **{
            "product_id": product_id,
            "name": "n",
            "brand": "b",
            "supplier_id": "SUP_001",
        },
        **{"category": "dairy", "storage_zone": "cold", "unit_of_measure": "kg"},
        **{
            "base_price": 10.0,
            "weight_grams": 1,
            "shelf_life_days": 1,
            "reorder_point_units": 10,
        },
        **fields,
    }


def make_supplier(supplier_id, edi_format, score=0.6, **fields):
    text_columns = (
        "supplier_name",
        "city",
        "categories_supplied",
        "serves_mother_hub_ids",
    )
    row = {
        "supplier_id": supplier_id,
        "edi_format": edi_format,
        "data_quality_score": score,
    }
    return {
        **dict.fromkeys(text_columns, ""),
        **row,
        "onboarded_date": date(2025, 12, 1),
        **fields,
    }


def make_calendar_rule(rule_id, start, end=None, **fields):
    dates = {"start_date": start, "end_date": end}
    return {
        "rule_id": rule_id,
        **dates,
        "categories": ["dairy"],
        "multiplier": 2.0,
        **fields,
    }


def make_stock(**stock_by_node):
    return [
        {"node_id": node_id, "product_id": "P", "stock": units}
        for node_id, units in stock_by_node.items()
    ]


def make_revenue_lines(*lines):
    columns = ("line_id", "product_id", "sale_date", "units", "unit_price")
    return [
        dict(zip(columns, (line_id, product_id, date(2026, 1, day), *amounts)))
        for line_id, (product_id, day, *amounts) in enumerate(lines)
    ]


def make_input_tables(*events, **tables):
    return {"raw_events": list(events), **tables}


NODE_HIERARCHY = [
    make_node("MH_A"),
    make_node("RH_A", "MH_A"),
    make_node("DS_A", "RH_A"),
    make_node("DS_B", "RH_A"),
]
CATALOGUE = {
    "dim_product": [
        make_product("P"),
        make_product("X", supplier_id="SUP_002", category="snacks"),
        make_product("PROD_001", supplier_id="SUP_003"),
    ],
    "dim_supplier": [
        make_supplier("SUP_001", "API"),
        make_supplier("SUP_002", "sftp_XML"),
        make_supplier("SUP_003", "email_manual"),
    ],
}
SCANNERS = [
    make_scanner("dead", battery_backed_rtc=False),
    make_scanner("old", firmware_version="v1.1.0"),
    make_scanner("old", "DS_B", firmware_version="v2.1.4"),
]


def _flag_and_layer_examples():
    tables = make_input_tables(
        make_event("drift", time="2025-11-30 23:59:59", device="dead", sold=2, lag=1),
        make_event("clean", time="2025-12-01 00:00:00", device="dead", sold=3, lag=24),
        make_event("may", time="2026-05-31 23:59:58", device="old", stock=-1),
        make_event(
            "midnight", time="2026-06-01 00:00:00", device="old", sold=5, lag=155.5
        ),
        *[make_event("copy", device="old", node="DS_B", sold="4 units")] * 2,
        make_event("typo", time=noon_on(11), device="dead", sold=999999, stock=999499),
        make_event("return", RETURN, rto=2),
        make_event("lower case", node="ds_1"),
        make_event(None, time="never", node=None),
        dim_scanner=SCANNERS,
        dim_node=NODE_HIERARCHY,
        **CATALOGUE,
    )

    def example(job, *args):
        return Example(job, tables, *args)

    def flag_example(job, flag, *event_ids):
        return example(
            job, "event_id", [(event_id,) for event_id in event_ids], f"flag_{flag}"
        )

    yield flag_example(
        "temporal_flags", "utc_drift OR flag_extreme_lag", "drift", "midnight"
    )
    yield flag_example("structural_flags", "null_rto_reason", "return")
    yield flag_example(
        "operational_flags", "negative_stock OR flag_ghost_inventory", "may"
    )
    yield flag_example("duplicate_flags", "exact_duplicate", "copy", "copy")
    yield flag_example("market_flags", "fat_finger", "typo")
    yield flag_example("bronze_events", "count = 3", "midnight", "copy")
    yield example("cast_events", "units_sold_raw", [("4 units",)] * 2, "units_sold = 4")
    reasons = [("lower case", "invalid_node_id"), (None, "invalid_event_type")]
    yield example("bronze_rejected_events", "event_id, rejection_reason", reasons)
    count_columns = (
        "input_rows, rejected_rows, flagged_rows, clean_rows, cnt_near_duplicate"
    )
    yield example("bronze_ingestion_log", count_columns, [(10, 2, 7, 1, 1)])
    yield example(
        "silver_events",
        "event_timestamp, processing_lag_hours",
        [("2025-12-01 05:29:59", 1.0), ("2026-06-01 00:00:00", 12.5)],
        "ts_quarantined OR ts_correction_applied != 'none'",
    )
    yield example("median_lag", "*", [("DS_A", 12.5)])
    yield example("correction_counts", "*", [("none", 7), ("utc_to_ist_plus_5h30m", 1)])
    yield example(
        "quarantine_summary", "ts_quarantined, events", [(False, 7), (True, 1)]
    )
    ranking = [("v1.1.0", "DS_A", 1, 1, 1, 2), ("v2.0.1", "DS_A", 1, 1, 1, 2)]
    yield example(
        "firmware_discrepancies", "*", [("v2.1.4", "DS_B", 2, 2, 1, 1), *ranking]
    )
    row_counts = [(8, 7), (2, None), (1, None), (0, 0), (8, 7), (3, None)]
    yield example("run_layers", "total_rows, flagged_rows", row_counts)
    yield example(
        "gold_daily_sales",
        "event_date, sales_events, units_sold, return_events, units_rto",
        [
            ("2025-12-01", 2, 5, 0, 0),
            ("2026-05-31", 1, 0, 0, 0),
            ("2026-06-10", 1, 4, 1, 2),
        ],
        "level = 'mother_hub'",
    )
    duplicate_filter = "flag = 'flag_exact_duplicate'"
    yield example(
        "flag_samples", "sample_rank, flagged_rows", [(1, 2), (2, 2)], duplicate_filter
    )
    cohorts = [("dead_rtc", 3, 2, 2 / 3, 1.0), ("old_firmware", 4, 4, 1.0, 0.75)]
    yield example("cohort_fault_rates", "*", cohorts, "events > 0")
    scores = [("SUP_001", 0.25, 1), ("SUP_002", None, 2), ("SUP_003", None, 2)]
    yield example("supplier_scorecard", "supplier_id, fault_rate, fault_rank", scores)
    # Out of 212 days, the first store has events on five and the second on one.
    counts_by_mode = dict.fromkeys([1, 2, 5, 6, 10, 14, 20, 22], 1) | {
        7: 2,
        13: 2,
        15: 207 + 211,
    }
    modes = [(mode, count, 43.0) for mode, count in counts_by_mode.items()]
    yield example(
        "anomaly_report", "mode, detected, anomaly_rate", modes, "detected > 0"
    )
    routes = [("bronze", ["flag_fat_finger"]), ("rejected", []), ("rejected", [])]
    routes.append(
        ("late", ["flag_extreme_lag", "flag_lag_smear", "flag_midnight_rollover"])
    )
    yield example(
        "stream_bronze",
        "route, flags",
        routes,
        "route != 'bronze' OR event_id = 'typo'",
    )
    yield example("stream_dedup", "event_id", [("copy",), ("return",), ("lower case",)])
    totals = [("DS_B", 2, 8, 0), ("DS_A", 1, 0, 2), ("ds_1", 1, 0, 0)]
    yield example(
        "stream_daily_totals", "node_id, events, units_sold, units_rto", totals
    )
    yield example("stream_latest_stock", "event_id, stock_on_hand", [("may", -1)])
    yield example(
        "incremental_event_merge", "event_id, copies", [("copy", 2)], "copies != 1"
    )


def _master_data_examples():
    nodes = [
        make_node(
            "DS_edge", "RH_A", lat=8.4, lon=97.5, operational_since=date(2026, 6, 29)
        ),
        make_node(" DS_A ", "RH_gone", city="Pune 2", lat=20.12345678),
        make_node("DS_full", capacity_dry_units=501, lat=None),
        make_node(
            "MH_odd",
            "MH_X",
            zone_type="commercial",
            lon=97.51,
            operational_since="2026-06-30",
        ),
    ]
    tables = {"raw_nodes": stringify_rows(nodes), "dim_node": NODE_HIERARCHY}
    flags = "city_corrupt orphaned_node capacity_overflow missing_coordinates out_of_india".split()
    yield Example(
        "bronze_nodes",
        tables,
        ", ".join(["node_id", "city_clean", *(f"int(flag_{flag})" for flag in flags)]),
        [
            ("DS_edge", None, 0, 0, 0, 0, 0),
            ("DS_A", "Pune", 1, 1, 0, 0, 0),
            ("DS_full", None, 0, 0, 1, 1, 0),
            ("MH_odd", None, 0, 0, 0, 0, 1),
        ],
    )
    by_type = [("darkstore", 3, 2, 1, 1), ("mother_hub", 1, 1, 0, 0)]
    yield Example("node_quality", tables, "*", by_type)
    yield Example(
        "corrupt_city_report", tables, "node_id, city_clean", [("DS_A", "Pune")]
    )
    conformed = [
        ("DS_edge", 8.4, "Asia/Kolkata"),
        (" DS_A ", 20.123457, "Asia/Kolkata"),
    ]
    yield Example("conformed_nodes", tables, "node_id, lat, timezone", conformed)

    def violation_example(job, tables, projection, violations):
        expected = [
            (key, rule) for key, rules in violations.items() for rule in rules.split()
        ]
        return Example(job, tables, projection, expected)

    violations = {
        "DS_full": "lat capacity_sum missing_parent",
        "MH_odd": "lon operational_since unexpected_parent not_warehouse",
    }
    yield violation_example("check_nodes", tables, "*", violations)

    products = [
        make_product("PROD_001", name=" Milk "),
        make_product("PROD_02", name=" ", base_price=float("nan"), pack_size_ml_or_g=0),
        make_product("PROD_003", category="beverages", brand=None),
        make_product("PROD_004", category="Dairy", storage_zone="dry"),
    ]
    violations = {
        "PROD_02": "product_id name base_price pack_size_ml_or_g",
        "PROD_003": "zone_for_category brand",
        "PROD_004": "category",
    }
    yield violation_example(
        "check_products", {"dim_product": products}, "*", violations
    )
    yield Example("conformed_products", {"dim_product": products}, "name", [("Milk",)])

    suppliers = [
        *CATALOGUE["dim_supplier"],
        make_supplier("SUP_004", "API", 0.59, onboarded_date=date(2025, 12, 2)),
        make_supplier("SUP_5", "email_manual", 1.01),
    ]
    violations = {
        "SUP_002": "edi_format",
        "SUP_004": "score_for_format onboarded_date",
        "SUP_5": "supplier_id data_quality_score",
    }
    yield violation_example(
        "check_suppliers", {"dim_supplier": suppliers}, "*", violations
    )

    scanners = [
        make_scanner("fine"),
        make_scanner("slow", avg_sync_latency_ms=400, scanner_zone="returns"),
        make_scanner(
            "worn", avg_sync_latency_ms=2001, is_degraded=True, chaos_affinity=None
        ),
    ]
    violations = {
        "slow": "degraded_latency zone_affinity",
        "worn": "avg_sync_latency_ms degraded_failures chaos_affinity",
    }
    yield violation_example(
        "check_scanners", {"dim_scanner": scanners}, "device_id, rule", violations
    )
    slots = [("fine", 1), ("worn", 2), ("slow", 3)]
    yield Example(
        "devices_per_node", {"dim_scanner": scanners}, "device_id, slot", slots
    )

    calendar = [
        make_calendar_rule(
            1, date(2025, 12, 1), date(2026, 6, 30), categories=[], cities=["Pune"]
        ),
        make_calendar_rule(
            2, date(2027, 1, 1), date(2027, 1, 1), categories=[None], scope="local"
        ),
        make_calendar_rule(3, date(2026, 7, 1), cities=["pune"]),
        make_calendar_rule(4, None, categories=None),
    ]
    violations = {
        2: "bad_range unknown_category unknown_scope",
        3: "outside_window unknown_city",
        4: "missing_date missing_category",
    }
    yield violation_example(
        "check_calendar",
        {"demand_calendar": calendar, "dim_node": NODE_HIERARCHY},
        "*",
        violations,
    )

    orphan_events = make_event("E", product="Q"), make_event(
        None, node=None, product="Q"
    )
    dimensions = {"dim_node": NODE_HIERARCHY, "dim_scanner": SCANNERS, **CATALOGUE}
    tables = make_input_tables(
        make_event("E", device="old"), *orphan_events, **dimensions
    )
    problems = [("duplicate", "E", 2), ("missing", "", 1), ("dangling", "Q", 2)]
    projection = "problem, key_value, row_count"
    yield Example(
        "check_keys", tables, projection, [*problems, ("duplicate", "old", 2)]
    )

    tables = {
        "dim_node": [
            *NODE_HIERARCHY[:3],
            make_node("DS_short", "MH_A"),
            make_node("DS_odd", "RH_A", tier="x"),
        ]
    }
    hierarchy = [("DS_A", "", "Pune", "tier_1", "RH_A", "Pune", "MH_A", "")]
    yield Example("publish_master_data", tables, "*", hierarchy)
    yield Example(
        "check_hierarchy", tables, "DISTINCT darkstore_id", [("DS_short",), ("DS_odd",)]
    )


def _profile_examples():
    tables = make_input_tables(
        *[make_event("copy", sold=1, stock=0, lag=0, session_id="S")] * 2,
        make_event(
            "echo",
            time=timestamp_at("12:00:00.999"),
            sold=1,
            lag="24,5",
            session_id="S",
        ),
        make_event(
            "next", time=timestamp_at("12:00:01.999"), sold="5 Units", stock=-1, lag=900
        ),
        make_event(
            "after",
            RETURN,
            "2026-07-01",
            "DS_B",
            rto_reason="",
            stock="",
            session_id="S",
        ),
        make_event("timeless", RETURN, "noon", "DS_B", None, lag=155.5),
    )

    def example(job, *args):
        return Example(job, tables, *args)

    nulls = [("stock_on_hand", 3, "50.00"), ("event_timestamp", 1, "16.67")]
    column_filter = "column_name IN ('stock_on_hand', 'event_timestamp', 'event_id')"
    yield example(
        "null_profile", "column_name, null_count, null_pct", nulls, column_filter
    )
    values = [
        ("DS_A", 4, 1),
        ("DS_B", 2, 2),
        ("", 1, 1),
        ("P", 5, 1),
        (SALE, 4, 1),
        (RETURN, 2, 2),
    ]
    yield example("value_counts", "column_value, row_count, value_rank", values)
    load_stats = [("rto_reason", 6, 6, 0), ("units_sold", 6, 2, 10)]
    projection = "column_name, row_count, null_count, char_count"
    yield example(
        "load_raw_layer",
        projection,
        load_stats,
        "column_name IN ('rto_reason', 'units_sold')",
    )
    yield example(
        "observed_dates", "*", [("DS_A", "2026-06-10"), ("DS_B", "2026-07-01")]
    )
    yield example("busiest_nodes", "*", [("DS_A", 4), ("DS_B", 2)])
    non_numeric = [
        ("units_sold", 4, 1, 1, ["5 Units"]),
        ("processing_lag_hours", 5, 1, 0, ["24,5"]),
    ]
    yield example("non_numeric_profile", "*", non_numeric, "non_numeric > 0")
    health = (6, noon_on(10), "2026-07-01 00:00:00", 1, 0, 1, 2, 2, 3, 1, 1, 1, 3, 1)
    yield example("feed_health", "*", [health])
    feeds = [("raw_events", 6, 6, 2, 1, 1, 0, 1, 2, 0, 1), ("clean_events", *[0] * 10)]
    yield example("feed_comparison", "*", feeds)
    yield example("duplicate_census", "*", [(1, 2, 1, 1)])
    yield example("hourly_profile", "*", [(12, 4, 4), (0, 1, 0)])
    bins = [(1, 0.0, 2), (10, 22.5, 1), (63, 155.0, 1), (80, 197.5, 1)]
    yield example("lag_histogram", "bin, lower_edge, events", bins, "events > 0")
    stats = [(4, 2.0, 2.0, 1.0, 2.0, 8.0), (0, *[None] * 5)]
    yield example(
        "quantity_profile", "value_count, mean, stddev, p50, p75, upper_limit", stats
    )
    yield example("median_units", "*", [("DS_A", "P", 1.0)])
    yield example("subsecond_echoes", "event_id", [("echo",)])
    yield example(
        "session_duplicates", "copies, exact_repeats, near_repeats", [(3, 1, 1)]
    )
    yield example(
        "sessions_spanning_dates", "*", [("S", 2, "2026-06-10", "2026-07-01", 4)]
    )
    deduplicated = [("copy",), ("next",), ("after",), ("timeless",)]
    yield example("deduplicate_events", "event_id", deduplicated)


def _temporal_examples():
    session = {"device": "old", "session_id": "SES_DS_A_20260609_FUL"}
    tables = make_input_tables(
        make_event(
            "first",
            time=timestamp_at("00:00:00.5"),
            device="dead",
            arrived="2026-06-11 00:00:00.5",
        ),
        make_event(
            "night",
            time=timestamp_at("05:59:59"),
            sold=3,
            arrived="2026-06-11",
            **session,
        ),
        make_event(
            "return",
            RETURN,
            timestamp_at("05:30:00"),
            arrived="2026-06-11 06:00",
            **session,
        ),
        make_event(
            "dawn",
            SNAPSHOT,
            timestamp_at("06:00:00"),
            arrived="2026-06-10 05:45",
            **session,
        ),
        dim_scanner=SCANNERS,
    )

    def example(job, *args):
        return Example(job, tables, *args)

    yield example("dead_hour_events", "event_id", [("night",), ("return",)])
    devices = [
        ("dead", True, 1, 1, 1.0, 1, 1.0, 4.0),
        ("old", False, 3, 0, 0.0, 0, 0.0, 0.0),
    ]
    yield example("device_clock_profile", "*", devices)
    yield example(
        "arrival_delay", "delay_hours, status", [(24.5, "late"), (-0.25, "future")]
    )
    yield example("as_known_at", "*", [("DS_A", "2026-06-10", 1, 2, 3, 3, 0)])
    sequence = [("first", 1, 3), ("return", 2, 4), ("night", 3, 2), ("dawn", 4, 1)]
    yield example("resequence_events", "event_id, event_seq, arrival_seq", sequence)
    derived = [("SES_DS_A_20260610_SNAP_0600", False)]
    yield example(
        "session_keys", "derived_session_id, matches", derived, "event_id = 'dawn'"
    )
    corrected = [
        ("first", timestamp_at("05:30:00.500000")),
        ("night", "2026-06-09 18:59:59"),
    ]
    correction_filter = "correction != 'none'"
    yield example(
        "repair_device_clocks",
        "event_id, event_timestamp",
        corrected,
        correction_filter,
    )

    iso_format_event = make_event(
        "E", time="2026-06-10T12:00:00.000", node=None, device="a"
    )
    bursts = make_input_tables(
        *[make_event("E", device="a"), make_event("E", device="b")] * 10,
        iso_format_event,
    )
    yield Example("timestamp_bursts", bursts, "*", [("a", noon_on(10), 11, 1)])

    lags = make_input_tables(
        make_event("a", lag=48), make_event("b", lag="48,005"), make_event("c")
    )
    yield Example("split_late_events", lags, "event_id", [("b",)], "is_late")
    rounded = [(48.0, False), (48.01, True), (None, False)]
    yield Example(
        "round_lags", lags, "processing_lag_hours, precision_rounded", rounded
    )


def _coverage_examples():
    stores = [make_node("DS_A", "RH_A", operational_since=date(2026, 6, 28))]
    snapshots = (
        make_event("E", SNAPSHOT, noon_on(28), stock=level)
        for level in (5, 7, -1, "junk")
    )
    tables = make_input_tables(
        *snapshots, make_event("E", time=noon_on(30)), dim_node=stores
    )
    days = [
        ("2026-06-28", "complete"),
        ("2026-06-29", "blackout"),
        ("2026-06-30", "short"),
    ]
    yield Example("snapshot_completeness", tables, "business_date, status", days)
    yield Example(
        "fill_blackouts",
        tables,
        "*",
        [("DS_A", "2026-06-29", 7, noon_on(28), "inferred")],
    )

    tables = {
        **tables,
        "dim_node": [*stores, *(make_node(f"DS_{n:02}") for n in range(11))],
    }
    projection = "DISTINCT node_id, missing_days"
    outside_top_ten = [("DS_A", 210), ("DS_10", 212)]
    yield Example(
        "coverage_gaps", tables, projection, outside_top_ten, "NOT in_top_ten"
    )

    sales = {
        ("DS_A", 1): 17,
        ("DS_A", 2): 4,
        ("DS_B", 2): 3,
        ("DS_A", 3): 3,
        ("DS_B", 3): 3,
    }
    events = (
        make_event("E", time=noon_on(d), node=store)
        for store, d in Counter(sales).elements()
    )
    peak_rules = [
        make_calendar_rule(1, date(2026, 6, 2), date(2026, 6, 3)),
        make_calendar_rule(2, date(2026, 5, 1)),
    ]
    tables = make_input_tables(
        *events, dim_node=NODE_HIERARCHY, demand_calendar=peak_rules
    )
    days = [(7, 10.0, False), (6, 10.0, True), (0, None, False)]
    yield Example("masked_spike_days", tables, "fulfillments, month_mean, masked", days)
    diverging = [("DS_A", "2026-06-02", "RH_A", 4, 17, 3, 0)]
    yield Example("peer_demand_divergence", tables, "*", diverging)


def _stock_examples():
    from_hub = {"source_node": "RH_A", "destination_node": "DS_A"}
    base_events = [
        make_event("count", SNAPSHOT, timestamp_at("06:00:00"), product=None, stock=10),
        make_event(
            "delivery",
            DELIVERY,
            timestamp_at("07:00:00"),
            moved=48,
            stock=58,
            **from_hub,
        ),
        make_event("fine", time=timestamp_at("08:00:00"), sold=8, stock=50),
        make_event("return", RETURN, timestamp_at("09:00:00"), rto=3, stock=52),
        make_event("ghost", time=timestamp_at("13:00:00"), sold=3, stock=2),
        make_event(
            "recount", SNAPSHOT, timestamp_at("13:00:00"), product=None, stock=2
        ),
        make_event(
            "orphan", LATERAL, noon_on(11), moved=9, source_node="MISSING_SOURCE"
        ),
    ]
    tables = make_input_tables(
        *base_events,
        dim_node=NODE_HIERARCHY,
        opening_stock=make_stock(DS_A=10, RH_A=40),
        **CATALOGUE,
    )

    def example(job, *args):
        return Example(job, tables, *args)

    legs = [
        ("RH_A", 1, -8),
        ("DS_A", 1, 58),
        ("DS_A", 2, 50),
        ("DS_A", 3, 53),
        ("DS_A", 4, 50),
    ]
    yield example("stock_ledger", "node_id, leg_seq, balance", legs)
    yield example(
        "scheduled_snapshots",
        "hour(snapshot_time), total_stock",
        [(6, 10), (13, 50), (18, 50), (23, 50), (5, 40), (22, -8), (4, 0), (20, 0)],
        "date(snapshot_time) = '2026-06-10' AND node_id != 'DS_B'",
    )
    yield example(
        "stock_divergence", "*", [("DS_A", "P", timestamp_at("13:00:00"), 2, 50, 48)]
    )
    projection = "event_id, excess, extreme, beyond_three_sd, inbound_units"
    yield example("ghost_sales", projection, [("ghost", 1, False, False, 48)])
    yield example("return_balance_breaks", "stock_before, missing_units", [(50, 1)])
    yield example(
        "case_multiple_transfers", "*", [("P", "SUP_001", 10, 1, 1, 48.0, 1.0)]
    )

    # Earlier sales at the bigint limits must not affect the results for the base events' day.
    boundary_sales = (
        make_event("E", time=noon_on(9), sold=n)
        for n in (LARGEST, LARGEST, LARGEST, SMALLEST)
    )
    tables = make_input_tables(*boundary_sales, *base_events, dim_node=NODE_HIERARCHY)
    yield example("out_of_order_events", "event_id, expected_stock", [("ghost", 50)])
    projection = "count(*), collect_list(event_id) FILTER (WHERE out_of_order)"
    yield example("mark_out_of_order", projection, [(11, ["ghost"])])
    yield example(
        "phantom_replenishment", "event_id, net_flow, shortfall", [("delivery", 40, 48)]
    )
    yield example("anomaly_report", "detected", [(1,)], "mode = 25")
    yield example("as_known_at", "final_units", [(None,), (11,)])
    yield example("stream_daily_totals", "units_sold", [(None,), (11,)])
    yield example("gold_daily_sales", "DISTINCT units_sold", [(-1,), (11,)])
    yield example(
        "stock_ledger", "balance", [(-LARGEST,), (-48,)], "balance IS NOT NULL"
    )
    yield example("stock_divergence", "book_stock", [(None,)])
    yield example(
        "scheduled_snapshots", "DISTINCT total_stock", [(0,), (-48,), (None,)]
    )

    def make_dispatch(day, time, destination):
        row = {
            "source_node": "RH_A",
            "destination_node": destination,
            "product_id": "PROD_001_OLD_SKU",
        }
        return {**row, "dispatched_at": parse_datetime(f"2026-06-{day:02} {time}")}

    receipt_fields = {"product": "PROD_001", **from_hub}
    receipts = (
        make_event(f"E{day}", DELIVERY, noon_on(day), **receipt_fields)
        for day in range(1, 5)
    )
    dispatches = [
        (1, "03:00", "DS_A"),
        (2, "06:00", None),
        (3, "06:00:01", "DS_A"),
        (4, "04:00", "DS_B"),
    ]
    tables = make_input_tables(
        *receipts, hub_dispatches=[make_dispatch(*args) for args in dispatches]
    )
    yield example("unmatched_transfers", "event_id", [("E3",), ("E4",)])

    tables = make_input_tables(
        make_event("delivery", DELIVERY),
        make_event("too early", time="2026-06-09 11:59:59", arrived="2026-06-09 12:00"),
        make_event("a day later", time=noon_on(11), arrived="2026-06-11 12:00"),
        make_event("nearer", arrived="2026-06-12"),
    )
    yield example("pair_transfers_with_sales", "sale_event_id", [("a day later",)])


def _quantity_examples():
    def example(job, *args):
        return Example(job, tables, *args)

    # Units sold have a mean of 5 and a sample standard deviation of 20.
    tables = make_input_tables(
        *[make_event("E", sold=1)] * 24,
        make_event("wild", sold=101),
        dim_node=NODE_HIERARCHY,
        **CATALOGUE,
    )
    yield example(
        "cap_outliers", "event_id, units_sold", [("wild", 65)], "fat_finger_anomaly"
    )
    yield example(
        "grouped_outliers", "z_score, by_z_score, by_capacity", [(4.8, True, True)]
    )

    returns = ((7, 9), (8, 10), (9, 0))
    tables = make_input_tables(
        *(make_event("E", RETURN, rto=units, stock=level) for units, level in returns)
    )
    yield example("return_outliers", "units_rto, threshold", [(7, 3.0), (9, 3.0)])

    sales = (make_event("E", product="X", sold=units) for units in (10, 10, 10, 11, 12))
    tables = make_input_tables(
        *sales,
        make_event("E", sold=3),
        make_event("E", product=None, sold=5),
        **CATALOGUE,
    )
    yield example(
        "remove_gst", "units_sold_original, units_sold", [(12, 10)], "gst_removed"
    )
    yield example("cohort_median_ratio", "*", [(5, 2, 10.0, 4.0, 2.5)])

    tables = make_input_tables(
        make_event("E", DELIVERY, product="PROD_001_OLD_SKU", moved=9, stock=-2),
        make_event("E", DELIVERY, product="PROD_001", moved=10),
        **CATALOGUE,
    )
    repaired = [("PROD_001", 216, 0), ("PROD_001", 10, None)]
    yield example(
        "repair_values", "product_id, units_transferred, stock_on_hand", repaired
    )
    yield example(
        "silver_healed_events", "product_id, units_transferred", [("PROD_001", 10)]
    )

    tables = make_input_tables(
        *(make_event("E", RETURN, rto_reason=reason) for reason in ("late", "damaged")),
        *(
            make_event(product_id, RETURN, product=product_id, rto=1)
            for product_id in ("PROD_001", "X")
        ),
        *[make_event("E", product="PROD_001_OLD_SKU")] * 4,
        **CATALOGUE,
    )
    reasons = [("PROD_001", "damaged"), ("X", "unknown")]
    yield example("impute_return_reasons", "event_id, rto_reason", reasons, "imputed")
    yield example(
        "return_rates", "*", [("dairy", 4, 3, 0.75, 0.08), ("snacks", 0, 1, None, 0.02)]
    )


def _product_and_price_examples():
    def example(job, *args):
        return Example(job, tables, *args)

    old_sku, new_sku = "PROD_001_OLD_SKU", "PROD_001"
    sales = [
        (old_sku, 1),
        (old_sku, 7),
        (new_sku, 8),
        (new_sku, 9),
        ("late", 9),
        ("late", 20),
        ("brief", 7),
    ]
    tables = make_input_tables(
        *(make_event("E", time=noon_on(day), product=sku) for sku, day in sales)
    )
    successors = [
        (old_sku, 2, [new_sku]),
        (new_sku, 2, []),
        ("late", 1, []),
        ("brief", 1, [new_sku]),
    ]
    yield example("sku_succession", "product_id, events, successors", successors)
    yield example("weekly_sku_pivot", "*", [("2026-06-01", 0, 2), ("2026-06-08", 2, 0)])
    versions = [
        (old_sku, new_sku, 1, noon_on(1), noon_on(8), False),
        (new_sku, new_sku, 2, noon_on(8), None, True),
    ]
    yield example("sku_history", "*", versions, f"canonical_id = '{new_sku}'")

    prices = {"exact": "44,33", "above": "44.33000000000000001"}
    prices |= {"huge": "4.03e15", "vast": "4.03e90"}
    lines = [
        line
        for sku, price in prices.items()
        for line in [(sku, 1, 1, "40.3"), (sku, 2, 3, price)]
    ]
    catalogue = [make_product(sku, base_price=40.3) for sku in prices]
    tables = {"revenue_lines": make_revenue_lines(*lines), "dim_product": catalogue}
    ratios = {"above": 1.1, "huge": 1e14, "vast": 1e89}
    steps = [(sku, "2026-01-02", 1, 1.0, ratio) for sku, ratio in ratios.items()]
    yield example("unit_price_step", "*", steps)

    lines = [("P", 1, 1, price) for price in ("11.00", "11,80", "12.985", "1.049,50")]
    tables = {
        "revenue_lines": make_revenue_lines(*lines, ("unknown", 1, 1, "12")) * 2,
        **CATALOGUE,
    }
    normalized = [
        ("11.00", False),
        ("11.80", False),
        ("12.99", True),
        (None, False),
        ("12.00", False),
    ]
    yield example("normalize_prices", "unit_price, excess_precision", normalized)
    net_prices = [
        ("11.00", False),
        ("10.00", True),
        ("12.99", False),
        (None, False),
        ("12.00", False),
    ]
    yield example("remove_price_tax", "net_price, tax_removed", net_prices)

    lines = [("X", 1, 3, "44.33"), ("X", 1, 3, "47,55"), ("X", 1, -2, "44.335")]
    lines += [("X", 1, None, "59"), ("X", 1, 1, "junk"), ("P", 1, 1, "11.80")]
    lines += [("X", 1, 2_000_000_000, "1.18e15")]
    catalogue = [
        make_product("P"),
        make_product("X", supplier_id="SUP_002", base_price=40.3),
    ]
    tables = {
        "revenue_lines": make_revenue_lines(*lines) * 2,
        **CATALOGUE,
        "dim_product": catalogue,
    }
    restated = [
        (False, "44.33", "132.99", "0.00"),
        (True, "40.30", "120.90", "21.75"),
        (True, "37.58", "-75.16", "-13.52"),
        (True, "50.00", None, None),
        (False, None, None, None),
        (False, "11.80", "11.80", "0.00"),
        (True, f"{10**15}.00", f"{2 * 10**24}.00", f"{36 * 10**22}.00"),
    ]
    projection = "tax_removed, net_price, net_revenue, tax_amount"
    yield example("revenue_without_tax", projection, restated)


def _scanner_and_sequence_examples():
    def example(job, *args):
        return Example(job, tables, *args)

    scanners = [
        make_scanner("dead", battery_backed_rtc=False),
        make_scanner("dead", "DS_B"),
        make_scanner("old", firmware_version="v1.1.0"),
        make_scanner("slow", avg_sync_latency_ms=501),
    ]
    lags = {
        "half up": 1 / 32,
        "to midnight": 13,
        "day before": 13.001,
        "absurd": "1e308",
    }
    lags |= {"negative": -1, "unknown": "n/a"}
    tables = make_input_tables(
        *(
            make_event(event_id, time="2026-06-10", device="old", lag=lag)
            for event_id, lag in lags.items()
        ),
        make_event("smeared", time="2026-06-04", device="old", lag=155.5),
        make_event("day after", time="2026-06-09", device="old", lag=1),
        make_event("sound scanner", time="2026-06-10", device="slow", lag=1),
        *[
            make_event(
                "buffered", time="2026-06-09 23:59:59.5", device="slow", lag="20,5"
            )
        ]
        * 2,
        dim_scanner=scanners,
    )
    unrecoverable_ids = ("day before", "absurd", "negative", "unknown")
    expected_times = [
        ("half up", "midnight_rollover", timestamp_at("12:58:07"), True),
        ("to midnight", "midnight_rollover", timestamp_at("00:00:00"), True),
        *(
            (event_id, "midnight_rollover", timestamp_at("00:00:00"), False)
            for event_id in unrecoverable_ids
        ),
        ("smeared", "midnight_rollover", "2026-06-04 00:00:00", False),
        ("day after", "midnight_rollover", "2026-06-09 00:00:00", False),
        *[("buffered", "batch_heartbeat", "2026-06-09 16:30:00", True)] * 2,
    ]
    yield example(
        "recover_event_times",
        "event_id, fault, event_timestamp, recovered",
        expected_times,
    )

    tables = make_input_tables(
        make_event("E1", time=noon_on(1), device="dead", lag=25, sold=999999),
        make_event("E2", time=noon_on(2), device="dead", lag=25),
        make_event("E3", time=noon_on(3), device="dead", node="DS_B", lag=25),
        make_event("E4", time="2026-06-04", device="old", lag=25),
        make_event("E5", time=noon_on(5), device="old"),
        make_event("E5", time=noon_on(5), device="stray"),
        make_event("no scanner", time=noon_on(6), lag=25),
        dim_scanner=scanners,
    )
    repairs = [
        ("DS_A", "dead", "clock_battery", True, 2, 1.0, 1),
        ("DS_A", "dead", "network", True, 2, 1.0, 1),
        ("DS_A", "dead", "touchscreen", True, 1, 0.5, 1),
        ("DS_B", "dead", "network", True, 1, 1.0, 2),
        ("DS_A", "old", "firmware", True, 1, 0.5, 1),
        ("DS_A", "old", "network", True, 1, 0.5, 2),
        ("DS_A", "stray", "touchscreen", False, 1, 1.0, 1),
    ]
    projection = (
        "node_id, device_id, cause, registered, faulty_events, fault_share, repair_rank"
    )
    yield example("scanner_repair_list", projection, repairs)

    tables = make_input_tables(
        make_event("delivery", DELIVERY, "2025-12-01 01:00:00", stock=50),
        make_event("count", SNAPSHOT, "2025-12-01 02:00:00", stock=0),
        *[
            make_event(
                "drifted", time="2025-11-30 22:00:00", device="dead", sold=2, stock=46
            )
        ]
        * 2,
        make_event("no shelf", product=None, sold=2, stock=0),
        make_event("no time", time="never", sold=2, stock=0),
        dim_scanner=scanners,
    )
    sequence = [
        ("delivery", 1, False, 0, False),
        ("count", 2, False, 0, False),
        ("drifted", 3, True, 3, True),
        ("drifted", 4, False, 3, True),
        ("no shelf", None, False, 0, False),
        ("no time", None, False, 0, False),
    ]
    projection = "event_id, event_seq, flag_out_of_order, flag_count, any_flag"
    yield example("silver_sequenced_events", projection, sequence)

    def make_clean_event(
        event_id, kind, hour, stock=0, units_transferred=0, node="DS_A"
    ):
        row = {
            "event_id": event_id,
            "event_type": kind,
            "event_timestamp": parse_datetime(timestamp_at(f"{hour:02}")),
        }
        return {
            **row,
            "node_id": node,
            "stock_on_hand": stock,
            "units_transferred": units_transferred,
        }

    snapshots = [(6, 100), (9, 130), (9, 7), (12, 500)]
    deliveries = [
        ("early", 5, 4),
        ("first", 7, 10),
        ("at the count", 9, 20),
        ("hidden", 10, 5),
    ]
    deliveries += [("empty", 11, 0), ("uncounted", 13, 9)]
    events = [
        make_clean_event(f"count {n}", SNAPSHOT, *snapshot)
        for n, snapshot in enumerate(snapshots)
    ]
    events += [
        make_clean_event(event_id, DELIVERY, hour, units_transferred=units)
        for event_id, hour, units in deliveries
    ]
    events += [
        make_clean_event(f"B{hour}", SNAPSHOT, hour, node="DS_B") for hour in (6, 9)
    ]
    events += [
        make_clean_event(
            f"vast {n}", DELIVERY, 7, units_transferred=2**31 - 1, node="DS_B"
        )
        for n in (1, 2)
    ]
    tables = {"clean_events": events}
    outcomes = [
        ("early", 6, 100, 96, "missed"),
        ("first", 9, 130, 100, "caught"),
        ("at the count", 9, 130, 100, "caught"),
        ("hidden", 12, 500, 495, "missed"),
        *((f"vast {n}", 9, 0, 2 - 2**32, "caught") for n in (1, 2)),
    ]
    projection = "event_id, hour(count_timestamp), count_clean, count_drilled, outcome"
    yield example("phantom_delivery_drill", projection, outcomes)


def _planning_examples():
    def example(job, *args):
        return Example(job, tables, *args)

    start_date = date(2025, 12, 1)
    tables = {
        "dim_node": [
            *NODE_HIERARCHY,
            make_node("DS_C", "RH_A", tier="metropolitan"),
            make_node("DS_new", "RH_A", operational_since=date(2025, 12, 2)),
        ],
        "opening_stock": make_stock(
            DS_A=41, DS_B=-3, DS_C=10, DS_new=0, RH_A=100, MH_A=999
        ),
        "demand_calendar": [
            make_calendar_rule(1, start_date, multiplier=1.4, cities=["Elsewhere"]),
            make_calendar_rule(2, start_date, scope="metropolitan"),
            make_calendar_rule(3, start_date, multiplier=float("inf")),
            make_calendar_rule(4, start_date, multiplier=0.5, categories=["snacks"]),
        ],
        **CATALOGUE,
    }
    multipliers = [("DS_A", 1.4), ("DS_B", 1.4), ("DS_C", 2.0)]
    yield example(
        "demand_multipliers", "node_id, multiplier", multipliers, "multiplier != 1"
    )
    demand = [("DS_A", 4, 5), ("DS_B", 4, 0), ("DS_C", 7, 10)]
    yield example("expected_demand", "node_id, base_demand, demand", demand)
    yield example("reorder_needs", "*", [("DS_B", "P", -3, 10, 266, 269)])
    yield example("allocate_replenishment", "*", [("DS_B", "P", 269, "RH_A", 100)])
    yield example("rebalance_laterally", "*", [("DS_A", "P", "RH_A", 21, 10, "DS_B")])

    # 1 May 2026 is a Friday.
    sale = {"event_type": SALE, "node_id": "DS_A", "product_id": "P", "units_sold": 5}
    tables = {
        "clean_events": [
            {**sale, "event_timestamp": parse_datetime(f"2026-05-0{d}")}
            for d in (1, 2, 4)
        ]
    }
    exported = [(1, 5), (2, 5), (4, 5)]
    yield example("export_clean_events", "day(event_timestamp), units_sold", exported)
    yield example(
        "calendar_uplift", "factor, uplifted_units", [(1.4, 7), (1.3, 6), (1.0, 5)]
    )


EXAMPLES = [
    *_flag_and_layer_examples(),
    *_master_data_examples(),
    *_profile_examples(),
    *_temporal_examples(),
    *_coverage_examples(),
    *_stock_examples(),
    *_quantity_examples(),
    *_product_and_price_examples(),
    *_scanner_and_sequence_examples(),
    *_planning_examples(),
]
