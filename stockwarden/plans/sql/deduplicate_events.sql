WITH numbered AS (
    SELECT
        event_id, event_type, event_timestamp, node_id, device_id, product_id, units_sold, units_rto,
        units_transferred, source_node, destination_node, stock_on_hand, rto_reason, processing_lag_hours,
        session_id, arrived_at,
        row_number() OVER (
            ORDER BY event_timestamp, arrived_at, event_id, event_type, device_id, units_sold, units_rto,
                units_transferred, source_node, destination_node, stock_on_hand, rto_reason,
                processing_lag_hours, session_id
        ) AS line
    FROM parsed_events
),
without_copies AS (
    SELECT * FROM numbered
    QUALIFY event_timestamp IS NULL
        OR line = min(line) OVER (PARTITION BY node_id, product_id, units_sold, event_timestamp)
)
SELECT * EXCLUDE (line)
FROM without_copies
QUALIFY (
    event_timestamp < lag(event_timestamp) OVER (PARTITION BY node_id, product_id ORDER BY line) + INTERVAL 1 SECOND
) IS NOT TRUE
