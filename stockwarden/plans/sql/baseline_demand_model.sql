WITH days AS (
    SELECT day.node_id, business_date, count(event_timestamp) AS sales
    FROM node_days AS day
    LEFT JOIN parsed_sales AS sale ON sale.node_id = day.node_id AND event_timestamp::DATE = business_date
    WHERE node_type = 'darkstore'
    GROUP BY ALL
),
trained AS (
    SELECT node_id, avg(sales) AS training_mean
    FROM days
    WHERE business_date <= DATE '2026-05-31' AND sales > 0
        AND business_date NOT IN (SELECT spike_date FROM masked_spike_days WHERE masked)
    GROUP BY node_id
)
SELECT node_id, business_date AS forecast_date, sales AS actual_sales, training_mean
FROM days
JOIN trained USING (node_id)
WHERE business_date >= DATE '2026-06-01'
