SELECT
    'bronze_events' AS table_name,
    count(*) AS total_rows,
    count(*) FILTER (any_flag) AS flagged_rows,
    count(*) FILTER (NOT any_flag) AS clean_rows,
    min(event_timestamp) AS earliest_timestamp,
    max(event_timestamp) AS latest_timestamp
FROM bronze_events
UNION ALL
SELECT 'bronze_rejected_events', count(*), NULL, NULL, min(event_timestamp), max(event_timestamp)
FROM bronze_rejected_events
UNION ALL
SELECT 'bronze_ingestion_log', 1, NULL, NULL, NULL, NULL
UNION ALL
SELECT 'bronze_nodes', count(*), count(*) FILTER (any_flag), count(*) FILTER (NOT any_flag), NULL, NULL
FROM bronze_nodes
UNION ALL
SELECT
    'silver_events', count(*), count(*) FILTER (any_flag), count(*) FILTER (NOT any_flag),
    min(event_timestamp), max(event_timestamp)
FROM silver_events
UNION ALL
SELECT 'firmware_discrepancies', count(*), NULL, NULL, NULL, NULL FROM firmware_discrepancies
