"""Hub and store network: hierarchy, active days, geocoding and device attribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwarden.functions.clock import date_range
from stockwarden.functions.draws import hash_to_integer, seeded_hash
from stockwarden.functions.events import is_type
from stockwarden.functions.logic import null_as_false, labels_where, null_as_zero
from stockwarden.operators.ordered import position, scan
from stockwarden.operators.skew import join_lookup, get_shuffle_partitions
from stockwarden.policy import DEFAULT_POLICY, Policy
from stockwarden.sources.scratch import materialize
from stockwarden.vocabulary import SCANNER_ZONE_BY_EVENT_TYPE, STORE, TIERS

HIERARCHY_COLUMNS = (
    "darkstore_id",
    "darkstore_zone",
    "darkstore_city",
    "tier",
    "regional_hub_id",
    "regional_hub_city",
    "mother_hub_id",
    "mother_hub_zone",
)

_MICRODEGREES = 1_000_000


def filter_stores(nodes: DataFrame) -> DataFrame:
    """Return only the store nodes."""
    return nodes.filter(F.col("node_type") == STORE)


def join_store_ancestors(nodes: DataFrame) -> DataFrame:
    """Join each store to its parent and grandparent, with nulls for any missing from the master."""

    def build_parent_lookup(role: str, *columns: Column) -> DataFrame:
        return nodes.select(
            F.col("node_id").alias(f"_{role}"),
            F.col("node_id").alias(f"{role}_id"),
            F.col("node_type").alias(f"{role}_type"),
            *columns,
        )

    zone = F.coalesce("zone", F.lit(""))
    parent_id = F.col("parent_node_id")
    stores = filter_stores(nodes).select(
        F.col("node_id").alias("darkstore_id"),
        zone.alias("darkstore_zone"),
        F.col("city").alias("darkstore_city"),
        "tier",
        parent_id.alias("_regional_hub"),
    )
    regional_hubs = build_parent_lookup(
        "regional_hub",
        F.col("city").alias("regional_hub_city"),
        parent_id.alias("_mother_hub"),
    )
    mother_hubs = build_parent_lookup("mother_hub", zone.alias("mother_hub_zone"))
    hierarchy = join_lookup(
        join_lookup(stores, regional_hubs, ["_regional_hub"]),
        mother_hubs,
        ["_mother_hub"],
    )
    return hierarchy.drop("_regional_hub", "_mother_hub")


def _hierarchy_violations() -> Column:
    store, regional_hub, mother_hub = map(
        F.col, ("darkstore_id", "regional_hub_id", "mother_hub_id")
    )
    return labels_where(
        {
            "unknown_regional_hub": regional_hub.isNull(),
            "unknown_mother_hub": regional_hub.isNotNull() & mother_hub.isNull(),
            "cycle": (store == regional_hub)
            | (store == mother_hub)
            | (regional_hub == mother_hub),
            "unknown_tier": ~null_as_false(F.col("tier").isin(*TIERS)),
        }
    )


def flatten_hierarchy(nodes: DataFrame) -> DataFrame:
    """Return each valid store with its regional and mother hub. ``check_hierarchy`` lists the rest."""
    return (
        join_store_ancestors(nodes)
        .filter(F.size(_hierarchy_violations()) == 0)
        .select(*HIERARCHY_COLUMNS)
    )


def check_hierarchy(nodes: DataFrame) -> DataFrame:
    """Return one row per violation for each store excluded from the hierarchy."""
    violation = F.explode(_hierarchy_violations()).alias("problem")
    return join_store_ancestors(nodes).select("darkstore_id", violation)


def build_active_node_days(
    nodes: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per node and ``business_date`` in the window, from the node's opening date."""
    start_date = F.greatest("operational_since", F.lit(policy.window_start))
    days = F.explode(date_range(start_date, F.lit(policy.window_end)))
    # Each node explodes into hundreds of rows, so repartition first to use all tasks.
    return nodes.repartition(get_shuffle_partitions(nodes), "node_id").withColumn(
        "business_date", days
    )


def geocode_nodes(
    nodes: DataFrame, places: DataFrame, jitter_degrees: float = 0.008
) -> DataFrame:
    """Geocode each node to its zone centre, falling back to its city centre.

    Stores get a deterministic jitter based only on their ID, so map markers do not overlap or
    move between runs. Unknown places produce null coordinates rather than an error.
    """
    geocoded = nodes.select("node_id", "node_type", "zone", "city")
    for level in ("zone", "city"):
        centre = F.struct("lat", "lon").alias(f"{level}_centre")
        geocoded = join_lookup(
            geocoded, places.select(F.col("place_name").alias(level), centre), [level]
        )
    place = F.coalesce("zone_centre", "city_centre")
    # Stay one microdegree under the limit so that rounding cannot push a coordinate beyond it.
    max_offset = max(round(jitter_degrees * _MICRODEGREES) - 1, 0)

    def jitter_coordinate(axis: str) -> Column:
        offset = (
            hash_to_integer(seeded_hash(axis, "node_id"), -max_offset, max_offset)
            / _MICRODEGREES
        )
        jittered = place[axis] + F.when(F.col("node_type") == STORE, offset).otherwise(
            0
        )
        return F.round(jittered, 6).alias(axis)

    matched_by = F.when(F.isnotnull("zone_centre"), "zone").when(
        place.isNotNull(), "city"
    )
    return geocoded.select(
        "node_id",
        matched_by.otherwise("none").alias("matched_by"),
        place["lat"].alias("place_lat"),
        place["lon"].alias("place_lon"),
        jitter_coordinate("lat"),
        jitter_coordinate("lon"),
    )


def devices_per_node(scanners: DataFrame) -> DataFrame:
    """Number each node's devices with a ``slot``, keeping each scanner zone's slots contiguous."""
    order_cols = ["scanner_zone", "device_id"]
    node_devices = scanners.select(
        F.col("assigned_node_id").alias("node_id"), *order_cols
    )
    return scan(node_devices, ["node_id"], order_cols, {"slot": position()})


def attribute_device(events: DataFrame, scanners: DataFrame) -> DataFrame:
    """Attribute each event to a plausible scanner at its node so faults can be traced to hardware.

    The recorded device is kept if it is assigned to the node. Otherwise one is chosen by hash from
    the node's scanners in the event type's zone, falling back to all of the node's scanners.
    """
    assigned_devices = scanners.select(
        F.col("assigned_node_id").alias("node_id"),
        "device_id",
        F.lit("recorded").alias("basis"),
    )
    joined = materialize(
        join_lookup(events, assigned_devices, ["node_id", "device_id"]),
        partition_by=["basis"],
    )
    matched = joined.filter(F.isnotnull("basis")).withColumns(
        {"candidates": F.lit(1), "attributed_device_id": F.col("device_id")}
    )
    unmatched = joined.filter(F.isnull("basis")).drop("basis")
    return matched.unionByName(
        _assign_fallback_device(unmatched, devices_per_node(scanners))
    )


def _assign_fallback_device(events: DataFrame, node_devices: DataFrame) -> DataFrame:
    def build_pool(condition: Column) -> Column:
        """Return the contiguous slot range of the node's matching devices, or null if none match."""
        first_slot = F.min(F.when(condition, F.col("slot")))
        size = F.count_if(condition).cast("int")
        return F.when(size > 0, F.struct(first_slot.alias("first"), size.alias("size")))

    zone = F.col("scanner_zone")
    pools = node_devices.groupBy("node_id").agg(
        build_pool(F.lit(True)).alias("node_pool"),
        *(
            build_pool(zone == event_zone).alias(event_type)
            for event_type, event_zone in SCANNER_ZONE_BY_EVENT_TYPE.items()
        ),
    )
    zone_pool = F.coalesce(
        *(
            F.when(is_type(event_type), F.col(event_type))
            for event_type in SCANNER_ZONE_BY_EVENT_TYPE
        )
    )
    candidate_pool = F.coalesce(zone_pool, "node_pool")
    basis = (
        F.when(F.isnull("node_id"), "none")
        .when(zone_pool.isNotNull(), "zone")
        .when(candidate_pool.isNotNull(), "any")
        .otherwise("fallback")
    )
    slot = candidate_pool["first"] + hash_to_integer(
        seeded_hash("scanner", "event_id"), 0, candidate_pool["size"] - 1
    )
    with_slot = join_lookup(events, pools, ["node_id"]).select(
        *events.columns,
        basis.alias("basis"),
        null_as_zero(candidate_pool["size"]).alias("candidates"),
        slot.alias("slot"),
    )
    devices = node_devices.select("node_id", "slot", F.col("device_id").alias("drawn"))
    device_id = F.coalesce("drawn", F.concat(F.lit("SCAN_FALLBACK_"), "node_id"))
    with_device = join_lookup(with_slot, devices, ["node_id", "slot"])
    return with_device.withColumn("attributed_device_id", device_id).drop(
        "slot", "drawn"
    )
