WITH counts AS (
    SELECT node_id, event_timestamp, max(stock_on_hand) AS stock_on_hand
    FROM parsed_events
    WHERE event_type = 'snapshot' AND stock_on_hand IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT day.node_id, business_date, stock_on_hand, event_timestamp AS carried_from, 'inferred' AS source
FROM open_store_days AS day
ANTI JOIN observed_dates AS heard ON heard.node_id = day.node_id AND event_date = business_date
ASOF LEFT JOIN counts ON counts.node_id = day.node_id AND business_date::TIMESTAMP > event_timestamp
