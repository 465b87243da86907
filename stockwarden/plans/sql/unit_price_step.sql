WITH days AS (
    SELECT
        product_id, sale_date, base_price, sum(units * rough_price) AS revenue, sum(units) AS sold,
        if(count(price) = count(*), sum(units * price), NULL) AS exact_revenue
    FROM parsed_prices
    JOIN dim_product USING (product_id)
    WHERE sale_date IS NOT NULL AND units > 0 AND number IS NOT NULL AND isfinite(base_price) AND base_price > 0
    GROUP BY ALL
),
last_normal AS (
    SELECT product_id, max(sale_date) AS day
    FROM days
    WHERE ifnull(exact_revenue <= 1.10 * base_price::DECIMAL(24, 10) * sold::INT, revenue <= 1.10 * base_price * sold)
    GROUP BY ALL
)
SELECT
    product_id,
    min(sale_date) FILTER (sale_date > day) AS step_date,
    count(*) FILTER (sale_date > day) AS high_days,
    sum(revenue) FILTER (sale_date <= day) / sum(sold) FILTER (sale_date <= day) / base_price AS ratio_before,
    sum(revenue) FILTER (sale_date > day) / sum(sold) FILTER (sale_date > day) / base_price AS ratio_after
FROM days
JOIN last_normal USING (product_id)
GROUP BY product_id, base_price
HAVING high_days > 0
