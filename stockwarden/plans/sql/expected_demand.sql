WITH sized AS (
    SELECT
        node_id, product_id, stock,
        greatest(1, floor(
            capacity_units
            * CASE category
                WHEN 'dairy' THEN 0.007 WHEN 'beverages' THEN 0.005 WHEN 'snacks' THEN 0.004
                WHEN 'personal_care' THEN 0.002 WHEN 'household' THEN 0.002 ELSE 0.003
            END
            * CASE tier WHEN 'metropolitan' THEN 1.00 WHEN 'tier_1' THEN 0.65 WHEN 'tier_2' THEN 0.35 ELSE 0.50 END
        ))::BIGINT AS base_demand,
        ifnull(multiplier, 1.0) AS multiplier
    FROM open_shelves
    LEFT JOIN (SELECT * FROM demand_multipliers WHERE business_date = DATE '2025-12-01') USING (node_id, category)
)
SELECT *, greatest(0, least(stock, floor(base_demand * multiplier::DECIMAL(18, 6))))::BIGINT AS demand FROM sized
