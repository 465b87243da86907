-- The typed events with the flags that depend on no other event.
SELECT
    judged_events.*,
    edi,
    (dead_rtc AND event_timestamp < DATE '2025-12-01') IS TRUE AS flag_utc_drift,
    (event_timestamp > '2026-06-30 23:59:59') IS TRUE AS flag_future_timestamp,
    (slow AND strftime(event_timestamp, '%H:%M:%S') = '23:59:59') IS TRUE AS flag_batch_heartbeat,
    (old_firmware AND strftime(event_timestamp, '%H:%M:%S') = '00:00:00') IS TRUE AS flag_midnight_rollover,
    (processing_lag_hours = 155.5) IS TRUE AS flag_lag_smear,
    (processing_lag_hours > 24) IS TRUE AS flag_extreme_lag,
    (units_sold_raw ILIKE '%units%') IS TRUE AS flag_schema_poison_units,
    contains(processing_lag_hours_raw, ',') IS TRUE AS flag_decimal_separator,
    (event_type = 'rto_return' AND units_rto > 0 AND rto_reason IS NULL) IS TRUE AS flag_null_rto_reason,
    (event_type = 'inbound_transfer' AND units_transferred < 10 AND edi = 'email_manual') IS TRUE
        AS flag_uom_mismatch,
    (event_type = 'customer_fulfillment' AND ifnull(units_sold, 0)::HUGEINT - ifnull(stock_on_hand, 0) > 500)
        IS TRUE AS flag_ghost_inventory,
    (event_type = 'rto_return' AND units_rto >= 100 AND stock_on_hand <= 5) IS TRUE
        AS flag_reverse_logistics_void,
    (event_type = 'lateral_transfer' AND source_node = 'MISSING_SOURCE') IS TRUE AS flag_lateral_orphan,
    (stock_on_hand < 0) IS TRUE AS flag_negative_stock,
    (product_id = 'PROD_001_OLD_SKU') IS TRUE AS flag_sku_migration,
    (units_sold = 999999) IS TRUE AS flag_fat_finger,
    (slow AND processing_lag_hours BETWEEN 48 AND 72) IS TRUE AS flag_late_arriving
FROM judged_events
LEFT JOIN device_traits USING (device_id)
LEFT JOIN product_formats USING (product_id)
