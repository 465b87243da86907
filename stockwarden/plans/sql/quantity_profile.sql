WITH sizes AS (
    SELECT 'units_sold' AS measure, units_sold AS units FROM parsed_sales
    UNION ALL SELECT 'units_transferred', units_transferred FROM parsed_events WHERE event_type = 'inbound_transfer'
    UNION ALL SELECT unnest(['units_sold', 'units_transferred']), NULL
),
limited AS (
    SELECT *, avg(units) OVER of_measure + 3 * stddev_samp(units) OVER of_measure AS limit_of_measure
    FROM sizes
    WINDOW of_measure AS (PARTITION BY measure)
)
SELECT
    measure,
    count(units) AS value_count,
    avg(units) AS mean,
    stddev_samp(units) AS stddev,
    min(units) AS minimum,
    quantile_cont(units, 0.25) AS p25,
    quantile_cont(units, 0.5) AS p50,
    quantile_cont(units, 0.75) AS p75,
    quantile_cont(units, 0.99) AS p99,
    quantile_cont(units, 0.999) AS p999,
    max(units) AS maximum,
    any_value(limit_of_measure) AS upper_limit,
    count(*) FILTER (units > limit_of_measure) AS above_limit
FROM limited
GROUP BY measure
