WITH limited AS (
    SELECT *, avg(units_sold) OVER () + 3 * stddev_samp(units_sold) OVER () AS cap FROM parsed_sales
)
SELECT
    event_id, node_id, product_id, event_timestamp,
    units_sold AS units_sold_original,
    if(units_sold > cap, floor(cap)::BIGINT, units_sold) AS units_sold,
    (limited.units_sold > cap) IS TRUE AS fat_finger_anomaly
FROM limited
