WITH counts AS (
    SELECT
        device_id,
        count(*) AS events,
        count(*) FILTER (event_timestamp::TIME < TIME '05:30:00') AS night_events,
        count(*) FILTER (event_timestamp::TIME < TIME '00:00:01') AS midnight_events
    FROM parsed_events
    WHERE device_id IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY device_id
)
SELECT
    device_id,
    dead_rtc IS TRUE AS dead_rtc,
    events,
    night_events,
    night_events / events AS night_share,
    midnight_events,
    midnight_events / events AS midnight_share,
    midnight_share / nullif(sum(midnight_events) OVER () / sum(events) OVER (), 0) AS midnight_ratio
FROM counts
LEFT JOIN device_traits USING (device_id)
