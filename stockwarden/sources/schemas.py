"""Explicit schemas for the input tables, as mappings from column name to SQL type.

Schema inference is avoided: it costs an extra scan, and dirty data can change the inferred types.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

Schema = Mapping[str, str]


def all_text(columns: Iterable[str]) -> Schema:
    """Return a schema with each of the given columns typed as a string."""
    return dict.fromkeys(columns, "string")


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


EVENTS: Schema = {
    "event_id": "string",
    "event_type": "string",
    "event_timestamp": "timestamp_ntz",
    "node_id": "string",
    "device_id": "string",
    "product_id": "string",
    "units_sold": "bigint",
    "units_rto": "int",
    "units_transferred": "int",
    "source_node": "string",
    "destination_node": "string",
    "stock_on_hand": "int",
    "rto_reason": "string",
    "processing_lag_hours": "double",
    "session_id": "string",
}

# The typed event schema plus the time at which the central system received the event.
ARRIVED_EVENTS: Schema = {**EVENTS, "arrived_at": "timestamp_ntz"}

NODES: Schema = {
    "node_id": "string",
    "node_type": "string",
    "node_name": "string",
    "city": "string",
    "zone": "string",
    "zone_type": "string",
    "tier": "string",
    "parent_node_id": "string",
    "capacity_units": "int",
    "capacity_cold_units": "int",
    "capacity_beverage_units": "int",
    "capacity_dry_units": "int",
    "lat": "double",
    "lon": "double",
    "timezone": "string",
    "operational_since": "date",
}

SCANNERS: Schema = {
    "device_id": "string",
    "assigned_node_id": "string",
    "scanner_zone": "string",
    "firmware_version": "string",
    "firmware_release_date": "date",
    "battery_backed_rtc": "boolean",
    "avg_sync_latency_ms": "int",
    "is_degraded": "boolean",
    "chaos_affinity": "string",
    "last_calibrated": "date",
    "failure_count_30d": "int",
}

PRODUCTS: Schema = {
    "product_id": "string",
    "name": "string",
    "category": "string",
    "brand": "string",
    "unit_of_measure": "string",
    "base_price": "double",
    "pack_size_ml_or_g": "int",
    "weight_grams": "int",
    "shelf_life_days": "int",
    "storage_zone": "string",
    "reorder_point_units": "int",
    "supplier_id": "string",
}

SUPPLIERS: Schema = {
    "supplier_id": "string",
    "supplier_name": "string",
    "city": "string",
    "edi_format": "string",
    "data_quality_score": "double",
    "onboarded_date": "date",
    "categories_supplied": "string",
    "serves_mother_hub_ids": "string",
}

CALENDAR: Schema = {
    "rule_id": "bigint",
    "start_date": "date",
    "end_date": "date",
    "scope": "string",
    "zone_type": "string",
    "cities": "array<string>",
    "categories": "array<string>",
    "multiplier": "double",
    "time_window": "string",
    "reason": "string",
}

DISPATCHES: Schema = {
    "dispatch_id": "bigint",
    "source_node": "string",
    "destination_node": "string",
    "product_id": "string",
    "units": "int",
    "dispatched_at": "timestamp_ntz",
}

REVENUE_LINES: Schema = {
    "line_id": "bigint",
    "sale_date": "date",
    "node_id": "string",
    "product_id": "string",
    "units": "int",
    "unit_price": "string",
}

TABLES: Mapping[str, Schema] = {
    "raw_events": {**all_text(EVENTS), "arrived_at": "timestamp_ntz"},
    "raw_nodes": all_text(NODES),
    "clean_events": EVENTS,
    "dim_node": NODES,
    "dim_scanner": SCANNERS,
    "dim_product": PRODUCTS,
    "dim_supplier": SUPPLIERS,
    "demand_calendar": CALENDAR,
    "place_coordinates": {"place_name": "string", "lat": "double", "lon": "double"},
    "opening_stock": {"node_id": "string", "product_id": "string", "stock": "bigint"},
    "hub_dispatches": DISPATCHES,
    "revenue_lines": REVENUE_LINES,
}


def get_event_schema(*names: str) -> Schema:
    """Return the typed event schema restricted to the given columns."""
    return {name: ARRIVED_EVENTS[name] for name in names}
