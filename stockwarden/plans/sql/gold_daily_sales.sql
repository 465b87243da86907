WITH trusted AS (
    SELECT DISTINCT event_id, event_type, node_id, product_id, event_timestamp, units_sold, units_rto
    FROM silver_events
    WHERE event_type IN ('customer_fulfillment', 'rto_return')
        AND event_timestamp IS NOT NULL AND NOT ts_quarantined AND NOT flag_fat_finger
),
at_each_level AS (
    SELECT
        unnest(['darkstore', 'regional_hub', 'mother_hub']) AS level,
        unnest([darkstore_id, regional_hub_id, mother_hub_id]) AS node_id,
        event_timestamp::DATE AS event_date,
        event_type = 'rto_return' AS is_return,
        units_sold,
        units_rto
    FROM trusted
    JOIN publish_master_data ON darkstore_id = trusted.node_id
)
SELECT
    level,
    node_id,
    event_date,
    count(*) FILTER (NOT is_return) AS sales_events,
    ifnull(sum(units_sold) FILTER (NOT is_return), 0)::BIGINT AS units_sold,
    count(*) FILTER (is_return) AS return_events,
    ifnull(sum(units_rto) FILTER (is_return), 0)::BIGINT AS units_rto
FROM at_each_level
GROUP BY ALL
