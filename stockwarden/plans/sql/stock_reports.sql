-- The events that report a shelf's stock, under the product's current id.
SELECT * REPLACE (if(product_id = 'PROD_001_OLD_SKU', 'PROD_001', product_id) AS product_id)
FROM parsed_events
WHERE COLUMNS('^(node_id|product_id|event_timestamp|stock_on_hand)$') IS NOT NULL
