-- The typed events that arrived no earlier than their time and at most 77.5 hours after it.
SELECT * FROM parsed_events WHERE arrived_at BETWEEN event_timestamp AND event_timestamp + INTERVAL '77 hours 30 minutes'
