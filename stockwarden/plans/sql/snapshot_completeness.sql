SELECT
    day.node_id,
    business_date,
    count(event_timestamp) AS events,
    count(*) FILTER (event_type = 'snapshot') AS snapshots,
    CASE
        WHEN count(event_timestamp) = 0 THEN 'blackout'
        WHEN snapshots < 4 THEN 'short'
        WHEN snapshots = 4 THEN 'complete'
        ELSE 'excess'
    END AS status
FROM open_store_days AS day
LEFT JOIN parsed_events AS event ON event.node_id = day.node_id AND event_timestamp::DATE = business_date
GROUP BY day.node_id, business_date
