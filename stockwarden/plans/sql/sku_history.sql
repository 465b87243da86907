SELECT
    product_id,
    if(product_id = 'PROD_001_OLD_SKU', 'PROD_001', product_id) AS canonical_id,
    (row_number() OVER in_order)::INT AS version,
    min(event_timestamp) AS valid_from,
    lead(min(event_timestamp)) OVER in_order AS valid_to,
    valid_to IS NULL AS is_current
FROM parsed_events
WHERE product_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY product_id
WINDOW in_order AS (PARTITION BY canonical_id ORDER BY min(event_timestamp), product_id)
