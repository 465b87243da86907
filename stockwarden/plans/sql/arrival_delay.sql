SELECT
    event_id, node_id, device_id, event_timestamp, arrived_at,
    (epoch_us(arrived_at) - epoch_us(event_timestamp)) / 1e6 / 3600 AS delay_hours,
    if(delay_hours < 0, 'future', 'late') AS status
FROM parsed_events
WHERE delay_hours NOT BETWEEN 0 AND 24
