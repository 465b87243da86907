WITH repeated AS (
    SELECT count(*) AS copies FROM parsed_events
    GROUP BY node_id, product_id, units_sold, event_timestamp
    HAVING copies > 1
)
SELECT
    count(*) AS duplicate_groups,
    ifnull(sum(copies), 0)::BIGINT AS duplicate_rows,
    ifnull(sum(copies - 1), 0)::BIGINT AS surplus_copies,
    (SELECT count(*) FROM subsecond_echoes) AS subsecond_echoes
FROM repeated
