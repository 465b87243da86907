SELECT
    event_id, node_id, product_id, event_timestamp,
    (epoch_us(event_timestamp) - lag(epoch_us(event_timestamp)) OVER in_order) / 1e6 AS gap_seconds
FROM parsed_sales
WHERE node_id IS NOT NULL AND product_id IS NOT NULL
WINDOW in_order AS (PARTITION BY node_id, product_id ORDER BY event_timestamp, event_id)
QUALIFY gap_seconds > 0 AND gap_seconds < 1
