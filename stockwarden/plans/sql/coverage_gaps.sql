WITH gaps AS (
    SELECT day.node_id, business_date AS gap_date, count(*) OVER (PARTITION BY day.node_id) AS missing_days
    FROM node_days AS day
    ANTI JOIN observed_dates AS heard ON heard.node_id = day.node_id AND event_date = business_date
    WHERE node_type = 'darkstore'
)
SELECT *, dense_rank() OVER (ORDER BY missing_days DESC, node_id) <= 10 AS in_top_ten FROM gaps
