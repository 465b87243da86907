-- The typed events with the reason, if any, for keeping them out of bronze.
SELECT
    *,
    CASE
        WHEN coalesce(event_id, node_id, event_timestamp::VARCHAR) IS NULL THEN 'invalid_event_type'
        WHEN NOT regexp_matches(node_id, '(?s)^(DS|RH|MH).') THEN 'invalid_node_id'
    END AS rejection_reason
FROM parsed_events
