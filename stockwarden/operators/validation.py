"""Data contract checks for the master tables. One scan reports all violations of each row."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwarden import vocabulary
from stockwarden.functions.logic import decode, null_as_false, labels_where
from stockwarden.operators.nodes import flag_capacity_overflow
from stockwarden.policy import DEFAULT_POLICY, Policy
from stockwarden.sources import schemas

# Primary key column of each table.
PRIMARY_KEYS = {
    "raw_events": "event_id",
    "dim_node": "node_id",
    "dim_scanner": "device_id",
    "dim_product": "product_id",
    "dim_supplier": "supplier_id",
}

# Maps each foreign key (table, column) to the table whose primary key it references.
FOREIGN_KEYS = {
    ("raw_events", "node_id"): "dim_node",
    ("raw_events", "device_id"): "dim_scanner",
    ("raw_events", "product_id"): "dim_product",
    ("dim_scanner", "assigned_node_id"): "dim_node",
    ("dim_node", "parent_node_id"): "dim_node",
    ("dim_product", "supplier_id"): "dim_supplier",
}

# Data quality score threshold: the minimum for API suppliers and the maximum for e-mail suppliers.
_AUTOMATED_FEED_SCORE = 0.60
_MAX_SYNC_LATENCY_MS = 2000


def _valid_fields(
    columns: Iterable[str],
    conditions: Mapping[str, Column],
    optional: Sequence[str] = (),
) -> dict[str, Column]:
    """Build a validity predicate for each column. Only ``optional`` columns may be null."""
    return {
        name: F.when(F.isnull(name), name in optional).otherwise(
            conditions.get(name, True)
        )
        for name in columns
    }


def _rule_violations(valid: Mapping[str, Column], **violations: Column) -> Column:
    """Return an array naming a row's invalid fields and its cross-field ``violations``."""
    return labels_where(
        {name: ~is_valid for name, is_valid in valid.items()} | violations
    )


def _explode_violations(df: DataFrame, violations: Column, *keys: str) -> DataFrame:
    return df.select(*keys, F.explode(violations).alias("rule"))


def _is_in(col_name: str, allowed_values: Iterable[str]) -> Column:
    return F.col(col_name).isin(*allowed_values)


def check_products(products: DataFrame) -> DataFrame:
    """Return product violations: id format, allowed values, positive measures and storage zone."""
    return _explode_violations(products, _product_violations(), "product_id")


def conformed_products(products: DataFrame) -> DataFrame:
    """Return the products that pass validation, with whitespace trimmed from their names."""
    trimmed = F.regexp_replace("name", r"(?U)\A\s++|(?<!\s)\s++\z", "")
    return products.filter(F.size(_product_violations()) == 0).withColumn(
        "name", trimmed
    )


def _product_violations() -> Column:
    measures = (
        "base_price",
        "pack_size_ml_or_g",
        "weight_grams",
        "shelf_life_days",
        "reorder_point_units",
    )
    conditions = {
        "product_id": F.col("product_id").rlike(r"\APROD_[0-9]{3}\z"),
        "name": F.col("name").rlike(r"(?U)\S"),
        "category": _is_in("category", vocabulary.CATEGORIES),
        "unit_of_measure": _is_in("unit_of_measure", vocabulary.UNITS_OF_MEASURE),
        "storage_zone": _is_in("storage_zone", vocabulary.STORAGE_ZONES),
        **{name: (F.col(name) > 0) & ~F.isnan(name) for name in measures},
    }
    valid = _valid_fields(schemas.PRODUCTS, conditions, optional=["pack_size_ml_or_g"])
    expected_zone = decode("category", vocabulary.STORAGE_ZONE_BY_CATEGORY, "dry")
    mismatch = (
        valid["category"]
        & valid["storage_zone"]
        & (F.col("storage_zone") != expected_zone)
    )
    return _rule_violations(valid, zone_for_category=mismatch)


def check_suppliers(suppliers: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return supplier violations: id format, feed format and quality score for that format."""
    edi_format = F.col("edi_format")
    score = F.col("data_quality_score")
    conditions = {
        "supplier_id": F.col("supplier_id").rlike(r"\ASUP_[0-9]{3}\z"),
        "edi_format": _is_in("edi_format", vocabulary.EDI_FORMATS),
        "data_quality_score": score.between(0, 1),
        "onboarded_date": F.col("onboarded_date") <= policy.window_start,
    }
    valid = _valid_fields(schemas.SUPPLIERS, conditions)
    too_low = (edi_format == "API") & (score < _AUTOMATED_FEED_SCORE)
    too_high = (edi_format == "email_manual") & (score > _AUTOMATED_FEED_SCORE)
    implausible = valid["data_quality_score"] & (too_low | too_high)
    return _explode_violations(
        suppliers, _rule_violations(valid, score_for_format=implausible), "supplier_id"
    )


def check_nodes(nodes: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return typed nodes' violations: allowed values, capacity, location, opening date, parent."""
    return _explode_violations(nodes, _node_violations(policy), "node_id")


def conformed_nodes(nodes: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return valid typed nodes, rounding coordinates to six places and filling null time zones."""
    coordinates = {name: F.round(name, 6) for name in ("lat", "lon")}
    timezone = F.coalesce("timezone", F.lit(vocabulary.DEFAULT_TIMEZONE))
    valid_nodes = nodes.filter(F.size(_node_violations(policy)) == 0)
    return valid_nodes.withColumns({**coordinates, "timezone": timezone})


def _node_violations(policy: Policy) -> Column:
    zone_capacities = (
        "capacity_cold_units",
        "capacity_beverage_units",
        "capacity_dry_units",
    )
    conditions = {
        "node_type": _is_in("node_type", vocabulary.NODE_TYPES),
        "zone_type": _is_in("zone_type", vocabulary.ZONE_TYPES),
        "tier": _is_in("tier", vocabulary.TIERS),
        "capacity_units": F.col("capacity_units") > 0,
        **{name: F.col(name) >= 0 for name in zone_capacities},
        "lat": F.col("lat").between(*policy.latitude_range),
        "lon": F.col("lon").between(*policy.longitude_range),
        "operational_since": F.col("operational_since") < policy.window_end,
    }
    is_root = F.col("node_type") == vocabulary.MOTHER_HUB
    is_child = _is_in("node_type", (vocabulary.STORE, vocabulary.REGIONAL_HUB))
    return _rule_violations(
        _valid_fields(
            schemas.NODES, conditions, optional=["zone", "parent_node_id", "timezone"]
        ),
        capacity_sum=flag_capacity_overflow(policy),
        unexpected_parent=is_root & F.isnotnull("parent_node_id"),
        missing_parent=is_child & F.isnull("parent_node_id"),
        not_warehouse=is_root & (F.col("zone_type") != "warehouse"),
    )


def check_scanners(scanners: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return scanner violations: allowed values, ranges and cross-field consistency."""
    affinities = vocabulary.AFFINITY_BY_SCANNER_ZONE
    latency = F.col("avg_sync_latency_ms")
    failures = F.col("failure_count_30d")
    conditions = {
        "scanner_zone": _is_in("scanner_zone", affinities),
        "chaos_affinity": _is_in("chaos_affinity", affinities.values()),
        "firmware_version": _is_in("firmware_version", vocabulary.FIRMWARE_VERSIONS),
        "avg_sync_latency_ms": latency.between(1, _MAX_SYNC_LATENCY_MS),
        "failure_count_30d": failures >= 0,
        "last_calibrated": F.col("last_calibrated") <= policy.window_start,
    }
    valid = _valid_fields(schemas.SCANNERS, conditions)
    degraded_mismatch = F.col("is_degraded") != (latency >= policy.degraded_latency_ms)
    affinity_mismatch = F.col("chaos_affinity") != decode("scanner_zone", affinities)
    violations = _rule_violations(
        valid,
        degraded_latency=valid["avg_sync_latency_ms"] & degraded_mismatch,
        degraded_failures=F.col("is_degraded") & (failures == 0),
        zone_affinity=valid["chaos_affinity"] & affinity_mismatch,
    )
    return _explode_violations(scanners, violations, "device_id", "assigned_node_id")


def check_calendar(
    calendar: DataFrame, nodes: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per demand rule and problem: bad dates or values, or a city with no node."""
    start = F.col("start_date")
    end = F.col("end_date")
    bad_range = null_as_false(end <= start)
    outside_window = (start < policy.window_start) | (
        F.coalesce(end, start) > policy.window_end
    )
    unknown_categories = F.array_except(
        "categories", F.lit(list(vocabulary.CATEGORIES))
    )
    problems = {
        "missing_date": start.isNull(),
        "bad_range": bad_range,
        "outside_window": start.isNotNull() & ~bad_range & outside_window,
        "missing_category": F.isnull("categories"),
        "unknown_category": F.size(unknown_categories) > 0,
        "unknown_scope": ~_is_in("scope", vocabulary.CALENDAR_SCOPES),
        "unknown_zone_type": ~_is_in("zone_type", vocabulary.ZONE_TYPES),
    }
    unknown_cities = (
        calendar.select("rule_id", F.explode("cities").alias("city"))
        .join(nodes.select("city").distinct(), "city", "left_anti")
        .select("rule_id", F.lit("unknown_city").alias("problem"))
        .distinct()
    )
    malformed = calendar.select(
        "rule_id", F.explode(labels_where(problems)).alias("problem")
    )
    return malformed.unionByName(unknown_cities)


def check_keys(
    tables: Mapping[str, DataFrame],
    primary_keys: Mapping[str, str] = PRIMARY_KEYS,
    foreign_keys: Mapping[tuple[str, str], str] = FOREIGN_KEYS,
) -> DataFrame:
    """Return duplicate or null primary keys and dangling foreign keys, with their row counts.

    Values are aggregated before the join, so a hot key becomes a single row and causes no skew.
    """

    def count_key_values(targets: Mapping[tuple[str, str], str]) -> DataFrame:
        key_dfs = (
            tables[table].select(
                F.lit(table).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.lit(target).alias("target"),
                F.col(name).cast("string").alias("key_value"),
            )
            for (table, name), target in targets.items()
        )
        unioned = reduce(DataFrame.unionByName, key_dfs)
        return unioned.groupBy(*unioned.columns).agg(F.count("*").alias("row_count"))

    def count_primary_keys(table_names: Iterable[str]) -> DataFrame:
        return count_key_values(
            {(table, primary_keys[table]): table for table in table_names}
        )

    def build_report(df: DataFrame, problem: Column) -> DataFrame:
        report = df.withColumn("problem", problem).fillna("", subset=["key_value"])
        return report.select(
            "table_name", "column_name", "problem", "key_value", "row_count"
        )

    is_missing = F.isnull("key_value")
    invalid_pks = count_primary_keys(primary_keys).filter(
        is_missing | (F.col("row_count") > 1)
    )
    parent_keys = count_primary_keys(dict.fromkeys(foreign_keys.values())).select(
        "target", "key_value"
    )
    dangling_fks = (
        count_key_values(foreign_keys)
        .filter(~is_missing)
        .join(parent_keys, parent_keys.columns, "left_anti")
    )
    pk_report = build_report(
        invalid_pks, F.when(is_missing, "missing").otherwise("duplicate")
    )
    return pk_report.unionByName(build_report(dangling_fks, F.lit("dangling")))
