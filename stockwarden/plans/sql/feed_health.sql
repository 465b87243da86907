SELECT
    count(*) AS total_rows,
    min(event_timestamp) AS earliest,
    max(event_timestamp) AS latest,
    count(*) - count(event_timestamp) AS null_time,
    count(*) FILTER (event_timestamp < '2025-12-01') AS before_window,
    count(*) FILTER (event_timestamp > '2026-06-30 23:59:59') AS after_window,
    count(DISTINCT event_timestamp::DATE) AS distinct_dates,
    count(DISTINCT node_id) AS distinct_nodes,
    count(*) - count(stock_on_hand) AS null_stock,
    count(*) FILTER (stock_on_hand < 0) AS negative_stock,
    count(*) FILTER (event_type = 'rto_return' AND rto_reason IS NULL) AS returns_without_reason,
    count(*) - count(processing_lag_hours) AS null_lag,
    count(*) FILTER (processing_lag_hours > 24) AS extreme_lag,
    count(*) FILTER (processing_lag_hours = 155.5) AS smeared_lag
FROM parsed_events
