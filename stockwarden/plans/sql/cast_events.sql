SELECT * EXCLUDE (arrived_at) FROM parsed_events
