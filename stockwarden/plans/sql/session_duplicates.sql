WITH spaced AS (
    SELECT
        node_id, product_id, session_id, units_sold,
        epoch_us(event_timestamp) - lag(epoch_us(event_timestamp)) OVER in_order AS microseconds_after
    FROM parsed_sales
    WHERE COLUMNS('^(node_id|product_id|session_id|units_sold)$') IS NOT NULL
    WINDOW in_order AS (PARTITION BY node_id, product_id, session_id, units_sold ORDER BY event_timestamp)
)
SELECT
    node_id, product_id, session_id, units_sold,
    count(*) AS copies,
    count(*) FILTER (microseconds_after = 0) AS exact_repeats,
    count(*) FILTER (microseconds_after BETWEEN 1 AND 999999) AS near_repeats
FROM spaced
GROUP BY ALL
HAVING count(*) > 1
