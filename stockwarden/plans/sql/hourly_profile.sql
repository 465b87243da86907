SELECT
    hour(event_timestamp)::INT AS event_hour,
    count(*) AS events,
    count(*) FILTER (event_type = 'customer_fulfillment') AS fulfillments
FROM parsed_events
WHERE event_timestamp IS NOT NULL
GROUP BY ALL
