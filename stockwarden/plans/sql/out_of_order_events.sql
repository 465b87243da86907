WITH numbered AS (
    SELECT
        *,
        row_number() OVER in_order AS line,
        count(*) FILTER (event_type = 'inbound_transfer') OVER in_order AS deliveries_so_far
    FROM parsed_events
    WHERE node_id IS NOT NULL AND product_id IS NOT NULL AND event_timestamp IS NOT NULL
    WINDOW in_order AS (
        PARTITION BY node_id, product_id
        ORDER BY event_timestamp, event_id, event_type, stock_on_hand, units_sold, units_rto, units_transferred
        ROWS UNBOUNDED PRECEDING
    )
)
SELECT
    event_id, node_id, product_id, event_timestamp, stock_on_hand,
    first_value(event_id) OVER since_delivery AS transfer_event_id,
    (first_value(stock_on_hand) OVER since_delivery + sum(ifnull(
        CASE event_type
            WHEN 'rto_return' THEN units_rto
            WHEN 'customer_fulfillment' THEN -units_sold
            WHEN 'lateral_transfer' THEN -(units_transferred::BIGINT)
        END, 0
    )) OVER since_delivery)::BIGINT AS expected_stock
FROM numbered
WHERE deliveries_so_far > 0
WINDOW since_delivery AS (PARTITION BY node_id, product_id, deliveries_so_far ORDER BY line)
QUALIFY event_type = 'customer_fulfillment' AND stock_on_hand < expected_stock
