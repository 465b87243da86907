SELECT
    node_id,
    event_timestamp::DATE AS event_date,
    count(*) AS events,
    ifnull(sum(units_sold) FILTER (event_type = 'customer_fulfillment'), 0)::BIGINT AS units_sold,
    ifnull(sum(units_rto) FILTER (event_type = 'rto_return'), 0)::BIGINT AS units_rto,
    count(*) FILTER (arrived_at > event_timestamp + INTERVAL 24 HOUR) AS late_events
FROM timely_events
WHERE node_id IS NOT NULL
GROUP BY ALL
