SELECT
    assigned_node_id AS node_id,
    scanner_zone,
    device_id,
    row_number() OVER (PARTITION BY assigned_node_id ORDER BY scanner_zone, device_id) AS slot
FROM dim_scanner
