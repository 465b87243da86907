SELECT event_id, event_type, node_id, device_id, event_timestamp
FROM parsed_events
JOIN device_traits USING (device_id)
WHERE old_firmware AND event_timestamp::TIME < TIME '06:00:00'
