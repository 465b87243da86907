SELECT
    event_id, event_type, event_timestamp, node_id, device_id, product_id, units_sold, units_rto,
    units_transferred, source_node, destination_node, stock_on_hand, rto_reason, processing_lag_hours, session_id,
    (processing_lag_hours > 48) IS TRUE AS is_late
FROM parsed_events
