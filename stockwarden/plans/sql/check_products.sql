WITH judged AS (
    SELECT
        p.product_id AS id,
        regexp_full_match(p.product_id, 'PROD_[0-9]{3}') AS product_id,
        regexp_matches(p.name, '[^\s\v\x{85}\pZ]') AS name,
        p.category IN ('dairy', 'beverages', 'staples', 'snacks', 'personal_care', 'household', 'frozen') AS category,
        p.brand IS NOT NULL AS brand,
        p.unit_of_measure IN ('units', 'kg', 'litre') AS unit_of_measure,
        p.base_price > 0 AND NOT isnan(p.base_price) AS base_price,
        (p.pack_size_ml_or_g > 0) IS NOT FALSE AS pack_size_ml_or_g,
        p.weight_grams > 0 AS weight_grams,
        p.shelf_life_days > 0 AS shelf_life_days,
        p.storage_zone IN ('cold', 'dry', 'beverage') AS storage_zone,
        p.reorder_point_units > 0 AS reorder_point_units,
        p.supplier_id IS NOT NULL AS supplier_id,
        (
            p.storage_zone IN ('cold', 'dry', 'beverage') AND p.storage_zone <> CASE
                WHEN p.category IN ('dairy', 'frozen') THEN 'cold'
                WHEN p.category = 'beverages' THEN 'beverage'
                WHEN p.category IN ('staples', 'snacks', 'personal_care', 'household') THEN 'dry'
            END
        ) IS NOT TRUE AS zone_for_category
    FROM dim_product AS p
)
SELECT id AS product_id, rule
FROM judged UNPIVOT INCLUDE NULLS (kept FOR rule IN (* EXCLUDE (id)))
WHERE kept IS NOT TRUE
