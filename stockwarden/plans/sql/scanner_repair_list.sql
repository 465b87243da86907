WITH shown AS (
    SELECT
        node_id, event.device_id, firmware_version, last_calibrated,
        scanner.device_id IS NOT NULL AS registered,
        unnest(['clock_battery', 'firmware', 'network', 'touchscreen']) AS cause,
        unnest([
            NOT battery_backed_rtc,
            flag_future_timestamp OR flag_midnight_rollover,
            flag_batch_heartbeat OR flag_extreme_lag,
            flag_near_duplicate OR flag_fat_finger
        ]) AS shows
    FROM bronze_events AS event
    LEFT JOIN dim_scanner AS scanner ON scanner.device_id = event.device_id AND assigned_node_id = node_id
    WHERE node_id IS NOT NULL AND event.device_id IS NOT NULL
)
SELECT
    node_id, device_id, cause, registered, firmware_version, last_calibrated,
    count(*) AS events,
    count(*) FILTER (shows) AS faulty_events,
    faulty_events / count(*) AS fault_share,
    (dense_rank() OVER (PARTITION BY cause ORDER BY faulty_events DESC))::INT AS repair_rank
FROM shown
GROUP BY node_id, device_id, cause, registered, firmware_version, last_calibrated
HAVING faulty_events > 0
