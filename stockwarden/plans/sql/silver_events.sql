SELECT
    bronze.* REPLACE (
        event_timestamp + to_minutes(if(flag_utc_drift, 330, 0)) AS event_timestamp,
        if(flag_lag_smear, ifnull(median_lag_hours, 1.5), processing_lag_hours) AS processing_lag_hours
    ),
    bronze.event_timestamp AS event_timestamp_raw,
    if(flag_utc_drift, 'utc_to_ist_plus_5h30m', 'none') AS ts_correction_applied,
    flag_future_timestamp OR flag_batch_heartbeat OR flag_midnight_rollover AS ts_quarantined
FROM bronze_events AS bronze
LEFT JOIN median_lag USING (node_id)
