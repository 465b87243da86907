WITH by_flag AS (
    SELECT
        unnest([1, 3, 4, 5, 6, 7, 8, 10, 11, 12, 13, 14, 16, 17, 18, 19, 20, 22, 24]) AS mode,
        unnest([
            cnt_utc_drift, cnt_batch_heartbeat, cnt_future_timestamp, cnt_midnight_rollover, cnt_lag_smear,
            cnt_schema_poison_units, cnt_decimal_separator, cnt_null_rto_reason, cnt_uom_mismatch,
            cnt_ghost_inventory, cnt_exact_duplicate, cnt_near_duplicate, cnt_reverse_logistics_void,
            cnt_lateral_orphan, cnt_gst_drift, cnt_sku_migration, cnt_fat_finger, cnt_negative_stock,
            cnt_late_arriving
        ]) AS detected
    FROM bronze_ingestion_log
),
counts AS (
    SELECT * FROM by_flag
    UNION ALL SELECT 2, count(*) FROM dead_hour_events
    UNION ALL SELECT 9, count(*) FROM corrupt_city_report
    UNION ALL SELECT 15, count(*) FROM coverage_gaps
    UNION ALL SELECT 21, count(*) FROM normalize_prices WHERE excess_precision
    UNION ALL SELECT 23, count(*) FROM masked_spike_days WHERE masked
    UNION ALL SELECT 25, count(*) FROM out_of_order_events
)
SELECT
    mode,
    CASE
        WHEN mode <= 6 THEN 'Temporal'
        WHEN mode <= 11 THEN 'Structural'
        WHEN mode <= 17 THEN 'Operational'
        WHEN mode <= 23 THEN 'Market'
        ELSE 'LAD'
    END AS category,
    detected,
    (sum(detected) OVER ())::BIGINT AS total_detected,
    total_detected / (SELECT nullif(count(*), 0) FROM raw_events) AS anomaly_rate
FROM counts
