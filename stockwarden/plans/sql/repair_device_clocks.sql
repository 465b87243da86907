SELECT
    event_id, node_id, device_id,
    event_timestamp AS event_timestamp_raw,
    event_timestamp + to_minutes(shift) AS event_timestamp,
    CASE shift WHEN 330 THEN 'utc_to_ist_plus_5h30m' WHEN -660 THEN 'minus_11h' ELSE 'none' END AS correction
FROM clock_shifts
