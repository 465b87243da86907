WITH scored AS (
    SELECT
        supplier_id, edi_format, data_quality_score,
        count(any_flag) AS events,
        count(*) FILTER (flag_schema_poison_units) AS unit_suffix,
        count(*) FILTER (flag_decimal_separator) AS decimal_comma,
        count(*) FILTER (flag_uom_mismatch) AS uom_mismatch,
        count(*) FILTER (flag_gst_drift) AS gst_drift,
        count(*) FILTER (flag_schema_poison_units OR flag_decimal_separator OR flag_uom_mismatch OR flag_gst_drift)
            AS faulty_events
    FROM dim_supplier
    LEFT JOIN dim_product USING (supplier_id)
    LEFT JOIN bronze_events USING (product_id)
    GROUP BY ALL
)
SELECT
    *,
    faulty_events / nullif(events, 0) AS fault_rate,
    (dense_rank() OVER (ORDER BY faulty_events DESC))::INT AS fault_rank
FROM scored
