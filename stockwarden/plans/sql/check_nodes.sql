WITH judged AS (
    SELECT
        n.node_id AS id,
        COLUMNS('^(node_id|node_name|city)$') IS NOT NULL,
        n.node_type IN ('darkstore', 'regional_hub', 'mother_hub') AS node_type,
        n.zone_type IN ('residential', 'commercial', 'it_park_adjacent', 'transit_hub', 'warehouse') AS zone_type,
        n.tier IN ('metropolitan', 'tier_1', 'tier_2') AS tier,
        n.capacity_units >= 1 AS capacity_units,
        COLUMNS('^capacity_(cold|beverage|dry)_units$') >= 0,
        n.lat BETWEEN 8.4 AND 37.6 AS lat,
        n.lon BETWEEN 68 AND 97.5 AS lon,
        n.operational_since < DATE '2026-06-30' AS operational_since,
        (n.capacity_cold_units::BIGINT + n.capacity_beverage_units + n.capacity_dry_units > n.capacity_units)
            IS NOT TRUE AS capacity_sum,
        (n.node_type = 'mother_hub' AND n.parent_node_id IS NOT NULL) IS NOT TRUE AS unexpected_parent,
        (n.node_type IN ('darkstore', 'regional_hub') AND n.parent_node_id IS NULL) IS NOT TRUE AS missing_parent,
        (n.node_type = 'mother_hub' AND n.zone_type <> 'warehouse') IS NOT TRUE AS not_warehouse
    FROM parsed_nodes AS n
)
SELECT id AS node_id, rule
FROM judged UNPIVOT INCLUDE NULLS (kept FOR rule IN (* EXCLUDE (id)))
WHERE kept IS NOT TRUE
