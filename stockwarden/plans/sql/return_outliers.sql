SELECT
    event_id, node_id, product_id, event_timestamp, units_rto, stock_on_hand,
    3 * stddev_samp(units_rto) OVER () AS threshold
FROM parsed_events
WHERE event_type = 'rto_return'
QUALIFY units_rto > threshold AND stock_on_hand < 10
