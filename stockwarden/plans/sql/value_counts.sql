SELECT
    column_name,
    column_value,
    count(*) AS row_count,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, column_value) AS value_rank
FROM raw_events UNPIVOT (column_value FOR column_name IN (event_type, node_id, device_id, product_id, rto_reason))
GROUP BY column_name, column_value
