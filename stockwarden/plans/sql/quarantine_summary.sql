SELECT ts_quarantined, count(*) AS events, min(event_timestamp) AS earliest, max(event_timestamp) AS latest
FROM silver_events
GROUP BY ALL
