-- The traits that any scanner of each device id has.
SELECT
    device_id,
    bool_or(NOT battery_backed_rtc) AS dead_rtc,
    bool_or(firmware_version = 'v1.1.0') AS old_firmware,
    bool_or(avg_sync_latency_ms > 500) AS slow,
    bool_or(is_degraded) AS degraded,
    bool_or(failure_count_30d > 5) AS high_failure
FROM dim_scanner
GROUP BY device_id
