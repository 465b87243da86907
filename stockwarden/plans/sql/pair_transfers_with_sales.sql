WITH shelved AS (
    SELECT *, if(product_id = 'PROD_001_OLD_SKU', 'PROD_001', product_id) AS product, row_number() OVER () AS line
    FROM parsed_events
)
SELECT
    delivery.event_id AS transfer_event_id,
    delivery.node_id,
    delivery.product_id,
    delivery.event_timestamp AS transfer_timestamp,
    sale.event_id AS sale_event_id,
    sale.event_timestamp AS sale_timestamp
FROM shelved AS delivery
JOIN shelved AS sale USING (node_id, product)
WHERE delivery.event_type = 'inbound_transfer'
    AND sale.event_type = 'customer_fulfillment'
    AND abs(epoch_us(sale.event_timestamp) - epoch_us(delivery.event_timestamp)) <= 86400000000
QUALIFY row_number() OVER (PARTITION BY delivery.line ORDER BY sale.arrived_at, sale_timestamp, sale_event_id) = 1
