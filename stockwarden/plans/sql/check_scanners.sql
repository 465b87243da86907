WITH placed AS (
    SELECT
        *,
        list_position(['inbound', 'outbound', 'returns', 'stock_count'], scanner_zone) AS zone_place,
        list_position(['utc_drift', 'duplicate_echo', 'null_rto_reason', 'batch_heartbeat'], chaos_affinity)
            AS affinity_place
    FROM dim_scanner
),
judged AS (
    SELECT
        s.device_id AS device,
        s.assigned_node_id AS node,
        COLUMNS('^(device_id|assigned_node_id|firmware_release_date|battery_backed_rtc|is_degraded)$') IS NOT NULL,
        zone_place > 0 AS scanner_zone,
        affinity_place > 0 AS chaos_affinity,
        s.firmware_version IN ('v1.1.0', 'v1.2.3', 'v2.0.1', 'v2.1.4') AS firmware_version,
        s.avg_sync_latency_ms BETWEEN 1 AND 2000 AS avg_sync_latency_ms,
        s.failure_count_30d >= 0 AS failure_count_30d,
        s.last_calibrated <= DATE '2025-12-01' AS last_calibrated,
        (s.avg_sync_latency_ms BETWEEN 1 AND 2000 AND s.is_degraded <> (s.avg_sync_latency_ms >= 400))
            IS NOT TRUE AS degraded_latency,
        (s.is_degraded AND s.failure_count_30d = 0) IS NOT TRUE AS degraded_failures,
        (zone_place <> affinity_place) IS NOT TRUE AS zone_affinity
    FROM placed AS s
)
SELECT device AS device_id, node AS assigned_node_id, rule
FROM judged UNPIVOT INCLUDE NULLS (kept FOR rule IN (* EXCLUDE (device, node)))
WHERE kept IS NOT TRUE
