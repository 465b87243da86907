WITH by_time AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY node_id, product_id ORDER BY event_timestamp, event_id, arrived_at)
            AS event_seq
    FROM parsed_events
    WHERE node_id IS NOT NULL AND product_id IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT
    node_id, product_id, event_seq,
    row_number() OVER (PARTITION BY node_id, product_id ORDER BY arrived_at, event_seq) AS arrival_seq,
    event_id, event_timestamp, arrived_at,
    event_seq <> arrival_seq AS out_of_sequence
FROM by_time
