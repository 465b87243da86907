SELECT
    date_trunc('week', event_timestamp)::DATE AS week_start,
    count(*) FILTER (product_id = 'PROD_001') AS prod_001,
    count(*) FILTER (product_id = 'PROD_001_OLD_SKU') AS prod_001_old_sku
FROM parsed_events
WHERE product_id IN ('PROD_001', 'PROD_001_OLD_SKU') AND event_timestamp IS NOT NULL
GROUP BY ALL
