"""Small synthetic test tables that cover edge cases while respecting key constraints.

Values are sampled from small pools around the rule thresholds, so ties, nulls and boundary cases are
common. One (node, product) pair is a hot key, and a quarter of the events duplicate a single sale.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from stockwarden import vocabulary
from stockwarden.sources.schemas import NODES, TABLES

STORES = [f"DS_{index:02}" for index in range(16)]
PRODUCTS = ["PROD_001", "PROD_002", "PROD_003", "PROD_004", "PROD_5", "PROD_006"]
DEVICES = [f"SCAN_{index}" for index in range(8)]

# Window boundaries, month ends, and the New York DST transition that skips 02:30.
DAYS = (
    *(
        "2025-11-30",
        "2025-12-01",
        "2025-12-02",
        "2026-03-07",
        "2026-03-08",
        "2026-03-09",
    ),
    *("2026-05-31", "2026-06-01", "2026-06-30", "2026-07-01"),
)
TIMES_OF_DAY = (
    *(
        "00:00:00",
        "00:00:00.4",
        "02:30:00",
        "03:00:00",
        "05:29:59.999999",
        "05:30:00",
        "06:00:00",
    ),
    *("13:00:00", "13:00:00.6", "13:00:01.2", "13:00:02.2", "23:59:59", "23:59:59.7"),
)
INVALID_TIMESTAMPS = (
    None,
    "",
    "--",
    "2026-02-30",
    "2026-01-05 24:00:00",
    "2026-01-05 10:00",
    "2026-1-5",
)
INVALID_NUMBERS = (
    None,
    "",
    " ",
    "NaN",
    "n/a",
    "1e400",
    "9" * 21,
    "\t5",
    "0x10",
    "１２",
    "1_0",
    "5d",
)
EDGE_CASE_QUANTITIES = (
    "12 Units",
    " 3  units ",
    "a few units",
    "2.5",
    "-2.5",
    "1e1",
    "999999",
    "511",
)
LAGS = ("0.5", "0,75", "3", "24", "48", "72", "72.01", "155.5", "-0.01", "900")
DELAY_HOURS = (0, 0, 1, 1, 2, 24, 25, 77.5, 77.51, -0.001, 24 * 40)


def generate_edge_case_tables(
    seed: int, num_base_events: int = 2400
) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    nodes = _make_nodes(rng)
    events = [_make_event(rng) for _ in range(num_base_events)]
    events += [
        _make_resent_event(rng, event)
        for event in rng.sample(events, num_base_events // 10)
    ]
    duplicate_sale = {
        **events[0],
        "event_type": vocabulary.SALE,
        "event_timestamp": "2026-06-01 13:00:00",
        "node_id": "DS_00",
        "product_id": "PROD_002",
        "units_sold": "11",
        "stock_on_hand": "5",
    }
    events += [duplicate_sale] * (num_base_events // 3) + _make_sku_migration_events(
        duplicate_sale
    )
    rng.shuffle(events)
    return {
        "raw_events": events,
        "clean_events": [_make_clean_event(rng, index) for index in range(300)],
        "dim_node": nodes,
        "raw_nodes": [_make_raw_node(rng, node) for node in nodes * 3]
        + [_make_valid_raw_node()],
        "dim_scanner": _make_scanners(rng),
        "dim_product": [*_make_products(rng), _make_valid_product()],
        "dim_supplier": _make_suppliers(rng),
        "demand_calendar": [_make_calendar_rule(rng, rule_id) for rule_id in range(60)],
        "place_coordinates": [
            {"place_name": "Old Town", "lat": 12.3456789, "lon": 77.5},
            {"place_name": "Alpha", "lat": 19.0, "lon": 72.25},
        ],
        "opening_stock": _make_opening_stock(rng, nodes),
        "hub_dispatches": [
            _make_dispatch(rng, dispatch_id) for dispatch_id in range(200)
        ]
        * 2,
        "revenue_lines": [_make_revenue_line(rng, line_id) for line_id in range(300)]
        * 2,
    }


def _weighted_choice(
    rng: random.Random,
    common: tuple | list,
    rare: tuple | list,
    rare_probability: float = 0.1,
):
    return rng.choice(rare if rng.random() < rare_probability else common)


def _make_event(rng: random.Random) -> dict:
    day = rng.choice(DAYS)
    time_of_day = rng.choice(TIMES_OF_DAY)
    event_time = datetime.fromisoformat(f"{day} {time_of_day}")
    node_id = _weighted_choice(
        rng, ["DS_00"] * 4 + STORES[:4], [None, "DSX9", "DS", "ds_1", " DS_01", "RH_A"]
    )
    session_day = event_time - timedelta(days=rng.choice((0, 0, 1)))
    event_types = [vocabulary.SALE] * 4 + [
        *vocabulary.SCANNER_ZONE_BY_EVENT_TYPE,
        vocabulary.DELIVERY,
    ]
    return {
        "event_id": _weighted_choice(
            rng, [f"EVT_{rng.randrange(400):03}"], [None, None, "", "EVT_é"]
        ),
        "event_type": _weighted_choice(
            rng, event_types, [None, "SNAPSHOT", "unknown"], 0.05
        ),
        "event_timestamp": _weighted_choice(
            rng,
            [f"{day} {time_of_day}", f" {day}T{time_of_day} "],
            (*INVALID_TIMESTAMPS, day),
        ),
        "node_id": node_id,
        "device_id": _weighted_choice(rng, DEVICES, [None, "SCAN_UNLISTED"]),
        "product_id": rng.choice(
            ["PROD_002"] * 6 + PRODUCTS + ["PROD_001_OLD_SKU", None, "X"]
        ),
        "units_sold": _weighted_choice(
            rng,
            ("0", "1", "10", "10", "11", "12", "40"),
            INVALID_NUMBERS + EDGE_CASE_QUANTITIES,
            0.2,
        ),
        "units_rto": _weighted_choice(
            rng, ("0", "1", "3", "99", "100"), (*INVALID_NUMBERS, "900", "900")
        ),
        "units_transferred": _weighted_choice(
            rng, ("0", "9", "10", "24", "48.0", "-3"), INVALID_NUMBERS
        ),
        "source_node": rng.choice(("RH_A", "RH_B", "DS_01", "MISSING_SOURCE", None)),
        "destination_node": rng.choice((node_id, node_id, "DS_02", None)),
        "stock_on_hand": _weighted_choice(
            rng,
            ("-1", "0", "5", "6", "10", "60"),
            (*INVALID_NUMBERS, "2147483647", "2147483648"),
        ),
        "rto_reason": rng.choice(
            (None, None, "", "damaged", "Damaged", ' said "no",\r\nleft\\')
        ),
        "processing_lag_hours": _weighted_choice(rng, LAGS, INVALID_NUMBERS),
        "session_id": _weighted_choice(
            rng,
            [f"SES_{node_id}_{session_day:%Y%m%d}_FUL"],
            [
                None,
                "20260230",
                f"{session_day:%Y%m%d}",
                f"S_{session_day:%Y%m%d}_99999999",
            ],
        ),
        "arrived_at": event_time + timedelta(hours=rng.choice(DELAY_HOURS)),
    }


def _make_resent_event(rng: random.Random, event: dict) -> dict:
    if rng.random() < 0.05:
        return {**event, "event_id": None, "node_id": None, "event_timestamp": "--"}
    arrived_at = event["arrived_at"] + timedelta(days=rng.choice((0, 0, 35)))
    return {
        **event,
        "arrived_at": arrived_at,
        "units_sold": rng.choice((event["units_sold"], "7")),
    }


def _make_sku_migration_events(template: dict) -> list[dict]:
    active_day_ranges = {
        "GONE": (2, 10),
        "NEXT_B": (11, 20),
        "NEXT_A": (9, 12),
        "TOO_LATE": (12, 20),
    }
    return [
        {**template, "product_id": product_id, "event_timestamp": f"2026-01-{day:02}"}
        | {"arrived_at": datetime(2026, 1, day, 1)}
        for product_id, days in active_day_ranges.items()
        for day in days
    ]


def _make_clean_event(rng: random.Random, index: int) -> dict:
    return {
        "event_id": f"CLEAN_{index}",
        "event_type": rng.choice(list(vocabulary.SCANNER_ZONE_BY_EVENT_TYPE)),
        "event_timestamp": datetime.fromisoformat(
            f"{rng.choice(DAYS)} {rng.choice(TIMES_OF_DAY)}"
        ),
        "node_id": rng.choice(STORES[:3]),
        "device_id": rng.choice(DEVICES),
        "product_id": rng.choice([*PRODUCTS[:2], None]),
        "units_sold": rng.choice((0, 5, 10, -7)),
        "units_rto": rng.choice((0, 2)),
        "units_transferred": rng.choice((0, 30)),
        "source_node": rng.choice((None, "", "DS_01")),
        "stock_on_hand": rng.choice((-1, 3, 80)),
        "rto_reason": rng.choice(
            (None, " padded\t", '"', "a,b\nc\rd", "\\", "🙂", "null", "#")
        ),
        "processing_lag_hours": rng.choice((0.1 + 0.2, 1e-7, 30.0, float("inf"))),
        "session_id": "SES",
    }


def _make_nodes(rng: random.Random) -> list[dict]:
    parents = {"MH_A": None, "RH_A": "MH_A", "RH_B": "MH_A", "RH_C": "MH_GONE"}
    parents |= {
        store_id: ("RH_A", "RH_B")[index // 8] for index, store_id in enumerate(STORES)
    }
    parents |= {
        "DS_90": "DS_90",
        "DS_91": "MH_A",
        "DS_92": None,
        "DS_93": "RH_C",
        "DS_94": "DS_00",
    }
    node_type_by_prefix = dict(zip(("DS", "RH", "MH"), vocabulary.NODE_TYPES))
    opening_dates = [date(2025, 12, 2), date(2026, 6, 30), date(2026, 7, 1)]
    return [
        {
            "node_id": node_id,
            "node_type": node_type_by_prefix[node_id[:2]],
            "node_name": f"Site {node_id}",
            "city": rng.choice(("Alpha", "Beta-Nagar", "Gamma")),
            "zone": rng.choice((None, "Old Town", "Nowhere")),
            "zone_type": rng.choice(("residential", "warehouse")),
            "tier": _weighted_choice(rng, vocabulary.TIERS, ["tier_9"]),
            "parent_node_id": parent_id,
            "capacity_units": rng.choice((0, 300, 400, 700, 1000, 1000)),
            "capacity_cold_units": rng.choice((100, 2**31 - 1)),
            "capacity_beverage_units": 100,
            "capacity_dry_units": rng.choice((-1, 100, 200)),
            "lat": rng.choice((8.4, 8.39, 37.6, 20.5)),
            "lon": rng.choice((68.0, 97.5, 97.51)),
            "timezone": "Asia/Kolkata",
            "operational_since": _weighted_choice(
                rng, [date(2024, 1, 1), date(2025, 12, 1)], opening_dates
            ),
        }
        for node_id, parent_id in parents.items()
    ]


def _make_raw_node(rng: random.Random, node: dict) -> dict:
    def to_noisy_string(value: object) -> str | None:
        text = None if value is None else str(value)
        return _weighted_choice(
            rng, [text], [None, "", f" {text} ", f"{text}\t", f"{text}\v", "📦 9"], 0.25
        )

    return {name: to_noisy_string(node[name]) for name in NODES}


def _make_valid_raw_node() -> dict:
    descriptive_values = (
        "DS_OK",
        "darkstore",
        "Site",
        "Alpha",
        None,
        "residential",
        "tier_1",
        "RH_A",
    )
    operational_values = (
        "300",
        "100",
        "100",
        "100",
        "12.34567891",
        "77.5",
        None,
        "2025-01-01",
    )
    return dict(zip(NODES, descriptive_values + operational_values))


def _make_scanners(rng: random.Random) -> list[dict]:
    affinity_by_zone = vocabulary.AFFINITY_BY_SCANNER_ZONE
    return [
        {
            "device_id": device_id,
            "assigned_node_id": node_id,
            "scanner_zone": _weighted_choice(
                rng, list(affinity_by_zone), [None, "roof"]
            ),
            "firmware_version": _weighted_choice(
                rng, vocabulary.FIRMWARE_VERSIONS, [None, "V1.1.0"]
            ),
            "firmware_release_date": _weighted_choice(rng, [date(2023, 1, 1)], [None]),
            "battery_backed_rtc": rng.choice((True, True, True, False, None)),
            "avg_sync_latency_ms": rng.choice((0, 1, 399, 400, 500, 501, 2001, None)),
            "is_degraded": rng.choice((True, False, None)),
            "chaos_affinity": _weighted_choice(
                rng, list(affinity_by_zone.values()), [None, "rust"]
            ),
            "last_calibrated": rng.choice((date(2025, 12, 1), date(2025, 12, 2), None)),
            "failure_count_30d": rng.choice((-1, 0, 5, 6, None)),
        }
        for node_id, device_count in {
            "DS_00": 6,
            "DS_01": 4,
            "DS_02": 2,
            "DS_GONE": 2,
        }.items()
        for device_id in rng.sample(DEVICES, device_count)
    ]


def _make_products(rng: random.Random) -> list[dict]:
    categories = ("dairy", "snacks", "dairy", "toys", None, "beverages")
    supplier_ids = ("SUP_001", "SUP_002", "SUP_003", "SUP_002", None, "SUP_GONE")
    return [
        {
            "product_id": product_id,
            "name": rng.choice(("Milk", "", " \t", "\xa0", None)),
            "category": category,
            "brand": rng.choice(("Acme", None)),
            "unit_of_measure": rng.choice(("kg", "KG")),
            "base_price": (
                100.0 if category == "dairy" else rng.choice((0.0, float("nan"), None))
            ),
            "pack_size_ml_or_g": rng.choice((None, 0, 5)),
            "weight_grams": rng.choice((None, -1, 5)),
            "shelf_life_days": rng.choice((0, 5)),
            "storage_zone": rng.choice(("cold", "dry", "attic", None)),
            "reorder_point_units": _weighted_choice(rng, (20, 30), (None, 0)),
            "supplier_id": supplier_id,
        }
        for product_id, category, supplier_id in zip(PRODUCTS, categories, supplier_ids)
    ]


def _make_valid_product() -> dict:
    values = (
        "PROD_099",
        " Tea\t",
        "staples",
        "Acme",
        "kg",
        9.5,
        None,
        5,
        5,
        "dry",
        20,
        "SUP_005",
    )
    return dict(zip(TABLES["dim_product"], values))


def _make_suppliers(rng: random.Random) -> list[dict]:
    edi_formats = [
        "EMAIL_manual",
        "SFTP_XML",
        "sftp_csv",
        None,
        *["API", "email_manual"] * 6,
    ]
    return [
        {
            "supplier_id": f"SUP_{index:03}" + ("\n" if index == 4 else ""),
            "supplier_name": rng.choice(("Acme", "", None)),
            "city": "Alpha",
            "edi_format": edi_format,
            "data_quality_score": rng.choice(
                (0.0, 0.59, 0.6, 0.61, 1.0, 1.1, float("nan"), None)
            ),
            "onboarded_date": rng.choice((date(2025, 12, 1), date(2025, 12, 2), None)),
            "categories_supplied": "dairy,snacks",
            "serves_mother_hub_ids": rng.choice(("MH_A", None)),
        }
        for index, edi_format in enumerate(edi_formats, start=1)
    ]


def _make_calendar_rule(rng: random.Random, rule_id: int) -> dict:
    start_date = date.fromisoformat(rng.choice(DAYS))
    return {
        "rule_id": rule_id,
        "start_date": _weighted_choice(rng, [start_date], [None]),
        "end_date": rng.choice(
            [None, *(start_date + timedelta(days=days) for days in (-1, 0, 1, 3))]
        ),
        "scope": rng.choice((None, "national", "metropolitan", "tier_1", "regional")),
        "zone_type": rng.choice((None, None, "residential", "harbour")),
        "cities": rng.choice(
            (None, None, [], ["Alpha"], ["Gamma", None], ["Atlantis"])
        ),
        "categories": rng.choice(
            (None, [], ["dairy", "dairy"], ["snacks", None], ["toys"])
        ),
        "multiplier": rng.choice(
            (0.8, 1.4, 2.1, 2.3, None, float("nan"), float("inf"))
        ),
    }


def _make_opening_stock(rng: random.Random, nodes: list[dict]) -> list[dict]:
    stock_levels = {
        "DS": (-5, 0, 19, 20, 29, 60, 81),
        "RH": (-1, 0, 70),
        "MH": (100, 170, 260),
    }
    return [
        {
            "node_id": node_id,
            "product_id": product_id,
            "stock": rng.choice(stock_levels[node_id[:2]]),
        }
        for node_id in [node["node_id"] for node in nodes]
        for product_id in [*PRODUCTS, "X"]
        if rng.random() < 0.9
    ]


def _make_dispatch(rng: random.Random, dispatch_id: int) -> dict:
    time_of_day = rng.choice(
        ("02:59:59.999", "03:00:00", "04:00:00", "06:00:00", "06:00:00.001")
    )
    return {
        "dispatch_id": dispatch_id,
        "source_node": rng.choice(("RH_A", "RH_B")),
        "destination_node": rng.choice((*STORES[:3], None)),
        "product_id": rng.choice((*PRODUCTS[:3], "PROD_001_OLD_SKU")),
        "units": rng.choice((None, 24)),
        "dispatched_at": datetime.fromisoformat(f"{rng.choice(DAYS)} {time_of_day}"),
    }


def _make_revenue_line(rng: random.Random, line_id: int) -> dict:
    day = rng.choice(DAYS)
    common_prices = (
        ("118.00", "118,004")
        if day > "2026-04"
        else ("100", "99.995", "100.5000", " 1.005e2")
    )
    return {
        "line_id": line_id,
        "sale_date": _weighted_choice(rng, [date.fromisoformat(day)], [None]),
        "node_id": rng.choice(STORES),
        "product_id": rng.choice((*PRODUCTS[:3], None)),
        "units": rng.choice((1, 2, 3, 0, -1, None)),
        "unit_price": _weighted_choice(
            rng, common_prices, (*INVALID_NUMBERS, "1.049,50")
        ),
    }
