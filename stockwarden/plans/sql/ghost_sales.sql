WITH oversold AS (
    SELECT *, units_sold - stock_on_hand AS excess, row_number() OVER () AS line
    FROM parsed_sales
    WHERE units_sold > stock_on_hand
),
deliveries AS (SELECT * FROM parsed_events WHERE event_type = 'inbound_transfer')
SELECT
    sale.event_id, sale.node_id, sale.product_id, sale.event_timestamp, sale.units_sold, sale.stock_on_hand,
    excess,
    excess > 500 AS extreme,
    (excess > (SELECT 3 * stddev_samp(units_sold) FROM parsed_sales)) IS TRUE AS beyond_three_sd,
    delivery.event_id AS inbound_event_id,
    delivery.event_timestamp AS inbound_timestamp,
    delivery.units_transferred AS inbound_units
FROM oversold AS sale
LEFT JOIN deliveries AS delivery
    ON delivery.node_id = sale.node_id
    AND delivery.product_id = sale.product_id
    AND delivery.event_timestamp <= sale.event_timestamp
QUALIFY row_number() OVER (
    PARTITION BY line ORDER BY inbound_timestamp DESC, inbound_event_id DESC NULLS LAST, inbound_units DESC NULLS LAST
) = 1
