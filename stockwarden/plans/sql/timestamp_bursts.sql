SELECT device_id, event_timestamp, count(*) AS events, count(DISTINCT node_id) AS nodes
FROM parsed_events
WHERE device_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY device_id, event_timestamp
HAVING count(*) > 10
