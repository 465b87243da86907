WITH RECURSIVE clipping AS (
    SELECT product_id, 0 AS rounds, count(*) AS at_start, list(units_sold) AS remaining
    FROM parsed_sales
    WHERE product_id IS NOT NULL AND units_sold IS NOT NULL
    GROUP BY product_id
    UNION ALL
    SELECT product_id, rounds + 1, at_start, list_filter(remaining, lambda units: units <= cut)
    FROM (SELECT *, list_avg(remaining) + 3 * list_stddev_samp(remaining) AS cut FROM clipping)
    WHERE list_max(remaining) > cut
)
SELECT
    product_id,
    rounds,
    len(remaining) AS kept,
    at_start - kept AS dropped,
    list_avg(remaining) AS mean,
    mean + 3 * list_stddev_samp(remaining) AS upper_limit
FROM clipping
QUALIFY rounds = max(rounds) OVER (PARTITION BY product_id)
