WITH lags AS (
    SELECT least(processing_lag_hours, 200) AS hours FROM parsed_events WHERE processing_lag_hours IS NOT NULL
),
span AS (
    SELECT
        min(hours) - if(min(hours) = max(hours), 0.5, 0) AS low,
        max(hours) + if(min(hours) = max(hours), 0.5, 0) AS high
    FROM lags
    HAVING count(*) > 0
),
bins AS (
    SELECT
        bin,
        low + (bin - 1) * ((high - low) / 80) AS lower_edge,
        if(bin = 80, high, low + bin * ((high - low) / 80)) AS upper_edge
    FROM (SELECT *, unnest(range(1, 81))::INT AS bin FROM span)
)
SELECT bin, lower_edge, upper_edge, count(hours) AS events
FROM bins
LEFT JOIN lags ON hours >= lower_edge AND (hours < upper_edge OR bin = 80)
GROUP BY ALL
