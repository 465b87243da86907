WITH numbered AS (
    SELECT
        *,
        CASE WHEN node_id IS NOT NULL AND product_id IS NOT NULL AND event_timestamp IS NOT NULL
            THEN row_number() OVER in_order END AS event_seq,
        count(*) FILTER (event_type = 'inbound_transfer') OVER in_order AS deliveries_so_far
    FROM silver_events
    WINDOW in_order AS (
        PARTITION BY node_id, product_id
        ORDER BY event_timestamp, event_id, event_type, stock_on_hand, units_sold, units_rto, units_transferred, flag_count
        ROWS UNBOUNDED PRECEDING
    )
),
judged AS (
    SELECT
        *,
        first_value(stock_on_hand) OVER since_delivery + sum(ifnull(
            CASE event_type
                WHEN 'rto_return' THEN units_rto
                WHEN 'customer_fulfillment' THEN -(units_sold::HUGEINT)
                WHEN 'lateral_transfer' THEN -(units_transferred::BIGINT)
            END, 0
        )) OVER since_delivery AS expected_stock,
        (
            event_seq > 0 AND deliveries_so_far > 0
            AND event_type = 'customer_fulfillment' AND stock_on_hand < expected_stock
        ) IS TRUE AS falls_short
    FROM numbered
    WINDOW since_delivery AS (PARTITION BY node_id, product_id, deliveries_so_far ORDER BY event_seq)
)
SELECT
    event_id, event_type, node_id, product_id, event_timestamp, stock_on_hand, event_seq,
    falls_short AS flag_out_of_order,
    judged.flag_count + falls_short::INT AS flag_count,
    judged.any_flag OR falls_short AS any_flag
FROM judged
