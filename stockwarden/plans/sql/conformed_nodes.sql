SELECT * REPLACE (round(lat, 6) AS lat, round(lon, 6) AS lon, ifnull(timezone, 'Asia/Kolkata') AS timezone)
FROM parsed_nodes
WHERE node_id IS NOT NULL AND node_name IS NOT NULL AND city IS NOT NULL
    AND zone_type IN ('residential', 'commercial', 'it_park_adjacent', 'transit_hub', 'warehouse')
    AND tier IN ('metropolitan', 'tier_1', 'tier_2')
    AND capacity_cold_units >= 0 AND capacity_beverage_units >= 0 AND capacity_dry_units >= 0
    AND capacity_units >= greatest(1, capacity_cold_units::BIGINT + capacity_beverage_units + capacity_dry_units)
    AND lat BETWEEN 8.4 AND 37.6 AND lon BETWEEN 68 AND 97.5
    AND operational_since < DATE '2026-06-30'
    AND CASE
        WHEN node_type = 'mother_hub' THEN parent_node_id IS NULL AND zone_type = 'warehouse'
        WHEN node_type IN ('darkstore', 'regional_hub') THEN parent_node_id IS NOT NULL
    END
