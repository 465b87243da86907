SELECT * REPLACE (regexp_replace(name, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS name)
FROM dim_product
ANTI JOIN check_products USING (product_id)
