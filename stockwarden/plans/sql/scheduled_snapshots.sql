WITH schedule AS (
    SELECT
        node_id,
        business_date + unnest(CASE node_type
            WHEN 'regional_hub' THEN ['05:00', '22:00']
            WHEN 'mother_hub' THEN ['04:00', '20:00']
            ELSE ['06:00', '13:00', '18:00', '23:30']
        END)::TIME AS snapshot_time
    FROM node_days
    WHERE business_date >= operational_since
),
opening AS (SELECT node_id, sum(stock) AS stock FROM opening_stock GROUP BY node_id),
moved AS (
    SELECT DISTINCT
        node_id, event_timestamp, sum(stock_change) OVER (PARTITION BY node_id ORDER BY event_timestamp) AS so_far
    FROM stock_legs
)
SELECT schedule.node_id, snapshot_time, (ifnull(stock, 0) + ifnull(so_far, 0))::BIGINT AS total_stock
FROM schedule
LEFT JOIN opening ON opening.node_id = schedule.node_id
ASOF LEFT JOIN moved ON moved.node_id = schedule.node_id AND snapshot_time >= event_timestamp
