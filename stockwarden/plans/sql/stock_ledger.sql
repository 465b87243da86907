SELECT
    node_id, product_id,
    row_number() OVER in_order AS leg_seq,
    event_id, event_timestamp, stock_change,
    (ifnull(stock, 0) + sum(stock_change) OVER in_order)::BIGINT AS balance
FROM stock_legs
LEFT JOIN opening_stock USING (node_id, product_id)
WINDOW in_order AS (
    PARTITION BY node_id, product_id ORDER BY event_timestamp, event_id, stock_change ROWS UNBOUNDED PRECEDING
)
