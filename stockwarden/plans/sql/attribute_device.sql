WITH offers AS (
    SELECT
        event_id, event_type, node_id, event.device_id,
        count(*) FILTER (scanner.device_id = event.device_id) AS recorded,
        count(*) FILTER (scanner_zone = CASE
            WHEN event_type = 'snapshot' THEN 'stock_count'
            WHEN event_type = 'inbound_transfer' THEN 'inbound'
            WHEN event_type IN ('customer_fulfillment', 'lateral_transfer') THEN 'outbound'
            WHEN event_type = 'rto_return' THEN 'returns'
        END) AS in_zone,
        count(assigned_node_id) AS at_node
    FROM (SELECT *, row_number() OVER () AS line FROM raw_events) AS event
    LEFT JOIN dim_scanner AS scanner ON assigned_node_id = node_id
    GROUP BY line, event_id, event_type, node_id, event.device_id
)
SELECT
    event_id, event_type, node_id, device_id,
    CASE
        WHEN node_id IS NULL THEN 'none'
        WHEN recorded > 0 THEN 'recorded'
        WHEN in_zone > 0 THEN 'zone'
        WHEN at_node > 0 THEN 'any'
        ELSE 'fallback'
    END AS basis,
    coalesce(nullif(recorded, 0), nullif(in_zone, 0), at_node)::INT AS candidates
FROM offers
