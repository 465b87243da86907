WITH counts AS (
    SELECT
        count(*) AS all_rows,
        (SELECT count(*) - count(event_timestamp) FROM parsed_events) AS event_timestamp,
        count(*) - count(nullif(COLUMNS(* EXCLUDE (event_timestamp))::VARCHAR, ''))
    FROM raw_events
)
SELECT
    column_name,
    null_count,
    (((20000 * null_count + all_rows) // (2 * all_rows)) * 0.01)::DECIMAL(5, 2) AS null_pct,
    (row_number() OVER (ORDER BY null_count DESC, column_name))::INT AS null_rank
FROM counts UNPIVOT (null_count FOR column_name IN (* EXCLUDE (all_rows)))
WHERE null_count > 0
