SELECT
    flag,
    (row_number() OVER (PARTITION BY flag ORDER BY event_id, node_id, product_id, event_timestamp))::INT
        AS sample_rank,
    count(*) OVER (PARTITION BY flag) AS flagged_rows,
    event_id, node_id, product_id, event_timestamp
FROM (SELECT * EXCLUDE (flag_count) FROM bronze_events) UNPIVOT (raised FOR flag IN (COLUMNS('^flag_')))
WHERE raised
QUALIFY sample_rank <= 5
