WITH days AS (
    SELECT
        day.node_id,
        business_date AS event_date,
        parent_node_id,
        count(event_timestamp) AS store_sales,
        (sum(store_sales) OVER (PARTITION BY parent_node_id, business_date) - store_sales)::BIGINT AS peer_sales
    FROM node_days AS day
    LEFT JOIN parsed_sales AS sale ON sale.node_id = day.node_id AND event_timestamp::DATE = business_date
    WHERE node_type = 'darkstore' AND parent_node_id IS NOT NULL
    GROUP BY day.node_id, business_date, parent_node_id
)
SELECT
    node_id, event_date, parent_node_id,
    store_sales,
    lag(store_sales) OVER in_order AS previous_store_sales,
    peer_sales,
    lag(peer_sales) OVER in_order AS previous_peer_sales
FROM days
WINDOW in_order AS (PARTITION BY node_id ORDER BY event_date)
QUALIFY store_sales < previous_store_sales AND peer_sales > previous_peer_sales
