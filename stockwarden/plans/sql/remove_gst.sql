WITH judged AS (
    SELECT
        *,
        (
            edi = 'sftp_xml' AND node_id IS NOT NULL
            AND units_sold > 1.10 * median(units_sold) OVER (PARTITION BY node_id, product_id)
        ) IS TRUE AS gst_removed
    FROM parsed_sales
    LEFT JOIN product_formats USING (product_id)
)
SELECT
    event_id, node_id, product_id, event_timestamp,
    units_sold AS units_sold_original,
    if(gst_removed, round(units_sold / 1.18)::BIGINT, units_sold) AS units_sold,
    gst_removed
FROM judged
