SELECT
    category,
    count(*) FILTER (event_type = 'customer_fulfillment') AS sales_events,
    count(*) FILTER (event_type = 'rto_return') AS return_events,
    return_events / nullif(sales_events, 0) AS return_rate,
    CASE
        WHEN category = 'dairy' THEN 0.08
        WHEN category = 'frozen' THEN 0.06
        WHEN category = 'personal_care' THEN 0.04
        WHEN category IN ('beverages', 'household') THEN 0.03
        WHEN category IN ('staples', 'snacks') THEN 0.02
    END::DOUBLE AS planned_rate
FROM dim_product AS product
LEFT JOIN raw_events AS event
    ON product.product_id = if(event.product_id = 'PROD_001_OLD_SKU', 'PROD_001', event.product_id)
WHERE category IS NOT NULL
GROUP BY category
