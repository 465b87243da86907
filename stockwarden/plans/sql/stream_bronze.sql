WITH flagged AS (
    SELECT
        single_event_flags.*,
        (event_type = 'customer_fulfillment' AND edi = 'sftp_xml' AND units_sold > 1.10 * median_units_sold) IS TRUE
            AS flag_gst_drift,
        row_number() OVER () AS line
    FROM single_event_flags
    LEFT JOIN median_units USING (node_id, product_id)
)
SELECT
    event_id, node_id, device_id, product_id, event_timestamp, arrived_at,
    CASE WHEN rejection_reason IS NOT NULL THEN 'rejected' WHEN processing_lag_hours > 48 THEN 'late' ELSE 'bronze' END
        AS route,
    ifnull(list(flag ORDER BY flag) FILTER (raised AND rejection_reason IS NULL), []) AS flags
FROM flagged UNPIVOT (raised FOR flag IN (COLUMNS('^flag_')))
GROUP BY line, event_id, node_id, device_id, product_id, event_timestamp, arrived_at, route
