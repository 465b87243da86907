SELECT
    event_id, event_type, node_id, product_id, event_timestamp, units_sold,
    count(*) OVER (PARTITION BY node_id, product_id, event_type, event_timestamp, units_sold) AS group_size,
    (epoch_us(event_timestamp) - lag(epoch_us(event_timestamp)) OVER in_order) / 1e6 AS gap_seconds,
    group_size > 1 AS flag_exact_duplicate,
    (gap_seconds < 1) IS TRUE AS flag_near_duplicate
FROM parsed_events
WINDOW in_order AS (PARTITION BY node_id, product_id, event_type ORDER BY event_timestamp, event_id, units_sold)
