SELECT
    event_id, node_id, product_id, category, units_sold,
    (units_sold - avg(units_sold) OVER alike) / nullif(stddev_samp(units_sold) OVER alike, 0) AS z_score,
    (z_score > 4) IS TRUE AS by_z_score,
    100 * units_sold::HUGEINT > 3 * capacity_units::BIGINT AS by_capacity
FROM parsed_sales
JOIN dim_node USING (node_id)
JOIN dim_product USING (product_id)
WHERE units_sold IS NOT NULL AND category IS NOT NULL
WINDOW alike AS (PARTITION BY node_id, category)
QUALIFY by_z_score OR by_capacity
