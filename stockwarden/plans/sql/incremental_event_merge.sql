SELECT
    event_id, node_id, product_id, event_timestamp, event_type, units_sold, stock_on_hand,
    count(*) OVER same_event AS copies,
    min(arrived_at) OVER same_event AS first_arrived_at,
    max(arrived_at) OVER same_event AS last_arrived_at
FROM parsed_events
WHERE event_id IS NOT NULL OR node_id IS NOT NULL OR event_timestamp IS NOT NULL
WINDOW same_event AS (PARTITION BY event_id, node_id, product_id, event_timestamp)
QUALIFY row_number() OVER (
    same_event
    ORDER BY arrived_at DESC, event_type DESC NULLS LAST, units_sold DESC NULLS LAST, stock_on_hand DESC NULLS LAST
) = 1
