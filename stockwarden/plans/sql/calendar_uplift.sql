WITH days AS (
    SELECT
        node_id, product_id,
        event_timestamp::DATE AS sale_date,
        sum(units_sold) AS units,
        CASE WHEN isodow(sale_date) >= 6 THEN 13 WHEN day(sale_date) <= 3 THEN 14 ELSE 10 END AS tenths
    FROM clean_events
    WHERE event_type = 'customer_fulfillment' AND product_id IS NOT NULL
    GROUP BY node_id, product_id, sale_date
)
SELECT
    node_id, product_id, sale_date,
    units::BIGINT AS base_units,
    tenths / 10 AS factor,
    (units * tenths // 10)::BIGINT AS uplifted_units
FROM days
