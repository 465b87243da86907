SELECT DISTINCT node_id, event_timestamp::DATE AS event_date FROM parsed_events WHERE event_timestamp IS NOT NULL
