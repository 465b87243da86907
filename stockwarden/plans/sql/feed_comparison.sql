WITH both_feeds AS (
    SELECT
        'raw_events' AS feed,
        * REPLACE (
            if(units_sold_raw ILIKE '%units%', NULL, units_sold) AS units_sold,
            if(contains(processing_lag_hours_raw, ','), NULL, processing_lag_hours) AS processing_lag_hours
        )
    FROM parsed_events
    UNION ALL BY NAME
    SELECT 'clean_events' AS feed, *, units_sold::VARCHAR AS units_sold_raw FROM clean_events
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY feed, node_id, product_id, event_timestamp, units_sold_raw) AS nth
    FROM both_feeds
)
SELECT
    feed,
    count(nth) AS total_rows,
    count(nth) - (SELECT count(*) FROM clean_events) AS row_delta,
    count(*) FILTER (event_type = 'customer_fulfillment' AND units_sold > stock_on_hand) AS oversold,
    count(*) FILTER (stock_on_hand < 0) AS negative_stock,
    count(*) FILTER (event_type = 'rto_return' AND rto_reason IS NULL) AS missing_reason,
    count(*) FILTER (contains(units_sold_raw, ' units')) AS unit_suffix,
    count(*) FILTER (event_timestamp > '2026-06-30 23:59:59') AS future_time,
    count(*) FILTER (processing_lag_hours > 24) AS extreme_lag,
    count(*) FILTER (product_id = 'PROD_001_OLD_SKU') AS old_sku,
    count(*) FILTER (nth > 1) AS surplus_copies
FROM (SELECT unnest(['raw_events', 'clean_events']) AS feed)
LEFT JOIN numbered USING (feed)
GROUP BY feed
