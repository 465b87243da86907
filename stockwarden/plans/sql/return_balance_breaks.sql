SELECT
    event_id, node_id, product_id, event_timestamp, units_rto,
    lag(stock_on_hand) OVER in_order AS stock_before,
    stock_on_hand,
    stock_before::BIGINT + units_rto - stock_on_hand AS missing_units
FROM parsed_events
WHERE COLUMNS('^(node_id|product_id|event_timestamp|stock_on_hand)$') IS NOT NULL
WINDOW in_order AS (
    PARTITION BY node_id, product_id ORDER BY event_timestamp, event_id, stock_on_hand, event_type, units_rto
)
QUALIFY event_type = 'rto_return' AND missing_units > 0
