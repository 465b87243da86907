WITH typical AS (
    SELECT node_id, product_id, median(units_sold) AS median_units_sold FROM parsed_sales GROUP BY ALL
)
SELECT
    event_id, event_type, node_id, product_id, units_sold, median_units_sold,
    (event_type = 'customer_fulfillment' AND edi = 'sftp_xml' AND units_sold > 1.10 * median_units_sold) IS TRUE
        AS flag_gst_drift,
    flag_sku_migration,
    flag_fat_finger
FROM single_event_flags
LEFT JOIN typical USING (node_id, product_id)
