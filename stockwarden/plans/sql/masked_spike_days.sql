WITH spikes AS (
    SELECT DISTINCT
        unnest(generate_series(start_date, ifnull(end_date, start_date), INTERVAL 1 DAY))::DATE AS spike_date
    FROM demand_calendar
),
days AS (SELECT event_timestamp::DATE AS day, count(*) AS sales FROM parsed_sales GROUP BY ALL)
SELECT
    spike_date,
    ifnull(max(sales) FILTER (day = spike_date), 0) AS fulfillments,
    avg(sales) AS month_mean,
    (10 * fulfillments * count(sales) < 7 * sum(sales)) IS TRUE AS masked
FROM spikes
LEFT JOIN days ON date_trunc('month', day) = date_trunc('month', spike_date)
GROUP BY spike_date
