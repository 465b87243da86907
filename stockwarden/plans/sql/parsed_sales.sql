-- The typed sales.
SELECT * FROM parsed_events WHERE event_type = 'customer_fulfillment'
