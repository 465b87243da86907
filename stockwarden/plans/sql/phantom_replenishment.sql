WITH intervals AS (
    SELECT
        node_id,
        lag(event_timestamp) OVER in_order AS opened,
        event_timestamp AS count_timestamp,
        lag(max(stock_on_hand)) OVER in_order AS count_before,
        max(stock_on_hand) AS count_after
    FROM parsed_events
    WHERE event_type = 'snapshot' AND stock_on_hand IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY node_id, event_timestamp
    WINDOW in_order AS (PARTITION BY node_id ORDER BY event_timestamp)
),
flows AS (
    SELECT
        node_id,
        event_timestamp,
        CASE event_type
            WHEN 'inbound_transfer' THEN units_transferred
            WHEN 'rto_return' THEN units_rto
            WHEN 'customer_fulfillment' THEN -units_sold
            WHEN 'lateral_transfer' THEN -(units_transferred::BIGINT)
        END AS units
    FROM parsed_events
    UNION ALL
    SELECT destination_node, event_timestamp, units_transferred
    FROM parsed_events WHERE event_type = 'lateral_transfer'
),
balanced AS (
    SELECT intervals.*, sum(units)::BIGINT AS net_flow
    FROM intervals
    JOIN flows ON flows.node_id = intervals.node_id AND event_timestamp > opened AND event_timestamp <= count_timestamp
    GROUP BY ALL
)
SELECT
    event_id, event.node_id, product_id, event_timestamp, units_transferred,
    count_timestamp, count_before, count_after, net_flow,
    count_before + net_flow - count_after AS shortfall
FROM parsed_events AS event
JOIN balanced ON balanced.node_id = event.node_id AND event_timestamp > opened AND event_timestamp <= count_timestamp
WHERE event_type = 'inbound_transfer' AND units_transferred > 0 AND shortfall >= units_transferred
