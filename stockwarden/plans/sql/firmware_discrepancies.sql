WITH per_store AS (
    SELECT
        firmware_version,
        node_id,
        count(*) AS discrepancies,
        (sum(count(*)) OVER (PARTITION BY firmware_version))::BIGINT AS firmware_total,
        count(*) OVER (PARTITION BY firmware_version) AS stores_affected
    FROM bronze_events AS event
    JOIN dim_scanner AS scanner ON scanner.device_id = event.device_id AND assigned_node_id = node_id
    WHERE any_flag AND strftime(event_timestamp, '%Y-%m') = '2026-06' AND firmware_version IS NOT NULL
    GROUP BY firmware_version, node_id
)
SELECT *, (dense_rank() OVER (ORDER BY firmware_total DESC))::INT AS firmware_rank FROM per_store
