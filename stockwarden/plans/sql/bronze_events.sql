WITH compared AS (
    SELECT
        * EXCLUDE (arrived_at, rejection_reason, edi),
        count(*) OVER (PARTITION BY node_id, product_id, event_type, event_timestamp, units_sold) > 1
            AS flag_exact_duplicate,
        (event_timestamp < lag(event_timestamp) OVER in_order + INTERVAL 1 SECOND) IS TRUE AS flag_near_duplicate,
        (
            event_type = 'customer_fulfillment' AND edi = 'sftp_xml' AND node_id IS NOT NULL
            AND units_sold > 1.10 * median(units_sold) OVER (PARTITION BY node_id, product_id, event_type)
        ) IS TRUE AS flag_gst_drift,
        false AS flag_out_of_order
    FROM single_event_flags
    WHERE rejection_reason IS NULL
    WINDOW in_order AS (
        PARTITION BY node_id, product_id, event_type
        ORDER BY event_timestamp, event_id, units_sold, device_id, units_sold_raw, units_rto, units_transferred,
            stock_on_hand, source_node, destination_node, processing_lag_hours_raw, rto_reason, session_id
    )
)
SELECT
    *,
    md5(concat(event_id, '|', node_id, '|', product_id, '|', event_timestamp))[:16] AS row_hash,
    list_bool_or([*COLUMNS('^flag_')]) AS any_flag,
    list_sum([*COLUMNS('^flag_')]::INT[])::INT AS flag_count
FROM compared
