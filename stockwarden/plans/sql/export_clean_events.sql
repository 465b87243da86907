SELECT
    nullif(COLUMNS('_(id|type|node|reason)$'), ''),
    event_timestamp, units_sold, units_rto, units_transferred, stock_on_hand, processing_lag_hours
FROM clean_events
