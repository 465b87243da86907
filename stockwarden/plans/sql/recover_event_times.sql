WITH estimated AS (
    SELECT
        *,
        CASE WHEN processing_lag_hours BETWEEN 0 AND 1e8 AND processing_lag_hours <> 155.5
            THEN arrived_at - to_seconds(round(processing_lag_hours * 3600)::BIGINT) END AS estimate,
        (estimate::DATE = event_timestamp::DATE) IS TRUE AS recovered
    FROM single_event_flags
    WHERE flag_batch_heartbeat OR flag_midnight_rollover
)
SELECT
    event_id, node_id, device_id, arrived_at,
    if(flag_batch_heartbeat, 'batch_heartbeat', 'midnight_rollover') AS fault,
    estimated.event_timestamp AS event_timestamp_raw,
    if(recovered, estimate, estimated.event_timestamp) AS event_timestamp,
    recovered
FROM estimated
