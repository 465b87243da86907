WITH judged AS (
    SELECT
        node_id,
        event_timestamp::DATE AS event_date,
        ifnull(units_sold, 0) AS units,
        arrived_at <= event_date + INTERVAL 1 DAY AS known
    FROM parsed_sales
    WHERE node_id IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT
    node_id,
    event_date,
    count(*) FILTER (known) AS known_sales,
    count(*) AS final_sales,
    sum(if(known, units, 0))::BIGINT AS known_units,
    sum(units)::BIGINT AS final_units,
    sum(if(known, 0, units))::BIGINT AS restated_units
FROM judged
GROUP BY ALL
