SELECT
    event_id,
    event_timestamp,
    session_id,
    'SES_' || node_id || strftime(event_timestamp, '_%Y%m%d_') || CASE event_type
        WHEN 'customer_fulfillment' THEN 'FUL'
        WHEN 'rto_return' THEN 'RTO'
        WHEN 'inbound_transfer' THEN 'TRF'
        WHEN 'lateral_transfer' THEN 'LAT'
        WHEN 'snapshot' THEN strftime(event_timestamp, 'SNAP_%H%M')
    END AS derived_session_id,
    (derived_session_id = session_id) IS TRUE AS matches
FROM parsed_events
