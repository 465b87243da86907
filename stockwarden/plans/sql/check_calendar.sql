WITH problems AS (
    SELECT
        rule_id,
        unnest([
            CASE
                WHEN start_date IS NULL THEN 'missing_date'
                WHEN end_date <= start_date THEN 'bad_range'
                WHEN start_date NOT BETWEEN '2025-12-01' AND '2026-06-30'
                    OR end_date NOT BETWEEN '2025-12-01' AND '2026-06-30' THEN 'outside_window'
            END,
            CASE WHEN categories IS NULL THEN 'missing_category' END,
            CASE WHEN scope NOT IN ('national', 'metropolitan', 'tier_1', 'tier_2') THEN 'unknown_scope' END,
            CASE WHEN zone_type NOT IN ('residential', 'commercial', 'it_park_adjacent', 'transit_hub', 'warehouse')
                THEN 'unknown_zone_type' END
        ]) AS problem
    FROM demand_calendar
    UNION
    SELECT rule_id, 'unknown_category'
    FROM (SELECT rule_id, unnest(categories) AS category FROM demand_calendar)
    WHERE (category IN ('dairy', 'beverages', 'staples', 'snacks', 'personal_care', 'household', 'frozen'))
        IS NOT TRUE
    UNION
    SELECT rule_id, 'unknown_city'
    FROM (SELECT rule_id, unnest(cities) AS city FROM demand_calendar)
    ANTI JOIN dim_node USING (city)
)
SELECT * FROM problems WHERE problem IS NOT NULL
