SELECT DISTINCT node_id, product_id, units_sold, event_timestamp FROM timely_events
