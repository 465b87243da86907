SELECT node_id, median(processing_lag_hours) AS median_lag_hours
FROM accepted_events
WHERE node_id IS NOT NULL AND processing_lag_hours <= 24
GROUP BY node_id
