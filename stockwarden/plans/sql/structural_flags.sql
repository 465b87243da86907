SELECT
    event_id, node_id, product_id, event_timestamp, units_sold_raw, processing_lag_hours_raw,
    flag_schema_poison_units, flag_decimal_separator, flag_null_rto_reason, flag_uom_mismatch
FROM single_event_flags
