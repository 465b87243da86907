SELECT
    session_id,
    count(DISTINCT event_timestamp::DATE) AS dates,
    min(event_timestamp)::DATE AS first_date,
    max(event_timestamp)::DATE AS last_date,
    count(event_timestamp) AS events
FROM parsed_events
WHERE session_id IS NOT NULL
GROUP BY session_id
HAVING dates >= 2
