WITH renamed AS (
    SELECT * REPLACE (
        if(product_id = 'PROD_001_OLD_SKU', 'PROD_001', product_id) AS product_id,
        if(stock_on_hand < 0, 0, stock_on_hand) AS stock_on_hand,
        event_timestamp + to_minutes(shift) AS event_timestamp
    )
    FROM clock_shifts
    WHERE rejection_reason IS NULL
),
in_units AS (
    SELECT * REPLACE (
        units_transferred::BIGINT
            * if(event_type = 'inbound_transfer' AND units_transferred < 10 AND edi = 'email_manual', 24, 1)
            AS units_transferred
    )
    FROM renamed
    LEFT JOIN product_formats USING (product_id)
    LEFT JOIN (SELECT product_id, category FROM dim_product) USING (product_id)
),
without_copies AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            ORDER BY event_timestamp, arrived_at, event_id, event_type, device_id, units_sold, units_rto,
                units_transferred, source_node, destination_node, stock_on_hand, rto_reason,
                processing_lag_hours, session_id
        ) AS line
        FROM in_units
    )
    QUALIFY event_timestamp IS NULL
        OR line = min(line) OVER (PARTITION BY node_id, product_id, units_sold, event_timestamp)
),
survivors AS (
    SELECT *, event_type = 'customer_fulfillment' AS is_sale
    FROM without_copies
    QUALIFY (
        event_timestamp
        < lag(event_timestamp) OVER (PARTITION BY node_id, product_id ORDER BY line) + INTERVAL 1 SECOND
    ) IS NOT TRUE
),
untaxed AS (
    SELECT * REPLACE (
        if(
            is_sale AND edi = 'sftp_xml' AND node_id IS NOT NULL
                AND units_sold > 1.10 * median(units_sold) FILTER (is_sale) OVER (PARTITION BY node_id, product_id),
            round(units_sold / 1.18)::BIGINT,
            units_sold
        ) AS units_sold
    )
    FROM survivors
),
limited AS (
    SELECT *, (SELECT avg(units_sold) + 3 * stddev_samp(units_sold) FROM untaxed WHERE is_sale) AS cap
    FROM untaxed
),
commonest AS (
    SELECT node_id, category, rto_reason AS usual
    FROM survivors
    WHERE event_type = 'rto_return' AND rto_reason IS NOT NULL
    GROUP BY node_id, category, rto_reason
    QUALIFY row_number() OVER (PARTITION BY node_id, category ORDER BY count(*) DESC, rto_reason) = 1
),
counts AS (
    SELECT node_id, event_timestamp, max(stock_on_hand) AS stock_on_hand
    FROM survivors
    WHERE event_type = 'snapshot' AND stock_on_hand IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT
    event_id, event_type, event_timestamp, node_id, device_id, product_id,
    if(is_sale AND units_sold > cap, floor(cap)::BIGINT, units_sold) AS units_sold,
    units_rto, units_transferred, source_node, destination_node, stock_on_hand,
    if(event_type = 'rto_return' AND units_rto > 0, coalesce(rto_reason, usual, 'unknown'), rto_reason) AS rto_reason,
    processing_lag_hours, session_id,
    'observed' AS source
FROM limited
LEFT JOIN commonest USING (node_id, category)
UNION ALL BY NAME
SELECT
    'snapshot' AS event_type, business_date::TIMESTAMP AS event_timestamp, day.node_id, counts.stock_on_hand,
    0 AS units_sold, 0 AS units_rto, 0 AS units_transferred,
    'inferred' AS source
FROM open_store_days AS day
ANTI JOIN survivors AS heard ON heard.node_id = day.node_id AND heard.event_timestamp::DATE = business_date
ASOF LEFT JOIN counts ON counts.node_id = day.node_id AND business_date::TIMESTAMP > counts.event_timestamp
