SELECT column_value AS node_id, row_count AS events
FROM value_counts
WHERE column_name = 'node_id' AND value_rank <= 5
