SELECT DISTINCT ON (node_id, product_id) node_id, product_id, event_id, event_timestamp, stock_on_hand
FROM stock_reports
WHERE event_timestamp <= arrived_at
ORDER BY event_timestamp DESC, event_id DESC NULLS LAST, stock_on_hand DESC
