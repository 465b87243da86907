SELECT
    event_id, node_id, device_id, event_timestamp, processing_lag_hours,
    flag_utc_drift, flag_future_timestamp, flag_batch_heartbeat, flag_midnight_rollover,
    flag_lag_smear, flag_extreme_lag, flag_late_arriving
FROM single_event_flags
