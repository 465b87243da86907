-- One row per signed change of a shelf's stock.
WITH transfers AS (
    SELECT * FROM parsed_events
    WHERE event_type = 'inbound_transfer'
        OR (event_type = 'lateral_transfer' AND source_node IS DISTINCT FROM 'MISSING_SOURCE')
),
legs AS (
    SELECT node_id, product_id, event_id, event_timestamp, -units_sold AS stock_change FROM parsed_sales
    UNION ALL
    SELECT node_id, product_id, event_id, event_timestamp, units_rto
    FROM parsed_events WHERE event_type = 'rto_return'
    UNION ALL
    SELECT source_node, product_id, event_id, event_timestamp, -(units_transferred::BIGINT) FROM transfers
    UNION ALL
    SELECT destination_node, product_id, event_id, event_timestamp, units_transferred FROM transfers
)
SELECT * REPLACE (if(product_id = 'PROD_001_OLD_SKU', 'PROD_001', product_id) AS product_id)
FROM legs
WHERE COLUMNS(* EXCLUDE (event_id)) IS NOT NULL
