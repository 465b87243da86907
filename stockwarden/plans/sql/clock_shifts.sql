-- The typed events with the minutes by which each one's time has to be moved.
WITH dated AS (
    SELECT
        *,
        list_filter(string_split(session_id, '_'), lambda piece: regexp_full_match(piece, '[0-9]{8}'))[-1] AS digits
    FROM judged_events
)
SELECT
    dated.* EXCLUDE (digits),
    CASE
        WHEN event_timestamp IS NULL THEN 0
        WHEN dead_rtc THEN 330
        WHEN old_firmware AND hour(event_timestamp) < 6 AND event_type IS DISTINCT FROM 'rto_return'
            AND strftime(event_timestamp - INTERVAL 1 DAY, '%Y%m%d') = digits THEN -660
        ELSE 0
    END AS shift
FROM dated
LEFT JOIN device_traits USING (device_id)
