WITH grid AS (
    SELECT *, unnest((SELECT list_distinct(list(category)) FROM dim_product)) AS category FROM open_store_days
)
SELECT node_id, business_date, category, greatest(max(multiplier), 1.0) AS multiplier
FROM grid
LEFT JOIN demand_calendar AS rule
    ON business_date BETWEEN start_date AND ifnull(end_date, start_date)
    AND list_contains(categories, category)
    AND (scope IS DISTINCT FROM 'metropolitan' OR tier = 'metropolitan')
    AND (scope IS NULL OR cities IS NULL OR list_contains(cities, city))
    AND (rule.zone_type IS NULL OR rule.zone_type = grid.zone_type)
    AND isfinite(multiplier)
GROUP BY node_id, business_date, category
