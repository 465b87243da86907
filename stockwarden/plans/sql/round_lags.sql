SELECT
    event_id,
    node_id,
    event.processing_lag_hours AS processing_lag_hours_original,
    ifnull(TRY_CAST(processing_lag_hours_original::VARCHAR AS DECIMAL(18, 2))::DOUBLE, processing_lag_hours_original)
        AS processing_lag_hours,
    (TRY_CAST(processing_lag_hours_original::VARCHAR AS DECIMAL(18, 2))::DOUBLE <> processing_lag_hours_original)
        IS TRUE AS precision_rounded
FROM parsed_events AS event
