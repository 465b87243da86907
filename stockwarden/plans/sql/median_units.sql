SELECT node_id, product_id, median(units_sold) AS median_units_sold
FROM accepted_events
WHERE event_type = 'customer_fulfillment' AND COLUMNS('^(node_id|product_id|units_sold)$') IS NOT NULL
GROUP BY node_id, product_id
