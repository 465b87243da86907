WITH primary_keys AS (
    SELECT 'raw_events' AS table_name, 'event_id' AS column_name, event_id AS id FROM raw_events
    UNION ALL SELECT 'dim_node', 'node_id', node_id FROM dim_node
    UNION ALL SELECT 'dim_scanner', 'device_id', device_id FROM dim_scanner
    UNION ALL SELECT 'dim_product', 'product_id', product_id FROM dim_product
    UNION ALL SELECT 'dim_supplier', 'supplier_id', supplier_id FROM dim_supplier
),
foreign_keys AS (
    SELECT 'raw_events' AS table_name, 'node_id' AS column_name, node_id AS id, 'dim_node' AS target
    FROM raw_events
    UNION ALL SELECT 'raw_events', 'device_id', device_id, 'dim_scanner' FROM raw_events
    UNION ALL SELECT 'raw_events', 'product_id', product_id, 'dim_product' FROM raw_events
    UNION ALL SELECT 'dim_scanner', 'assigned_node_id', assigned_node_id, 'dim_node' FROM dim_scanner
    UNION ALL SELECT 'dim_node', 'parent_node_id', parent_node_id, 'dim_node' FROM dim_node
    UNION ALL SELECT 'dim_product', 'supplier_id', supplier_id, 'dim_supplier' FROM dim_product
)
SELECT
    table_name,
    column_name,
    if(id IS NULL, 'missing', 'duplicate') AS problem,
    ifnull(id, '') AS key_value,
    count(*) AS row_count
FROM primary_keys
GROUP BY table_name, column_name, id
HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT f.table_name, f.column_name, 'dangling', f.id, count(*)
FROM foreign_keys AS f
ANTI JOIN primary_keys AS p ON p.table_name = f.target AND p.id = f.id
WHERE f.id IS NOT NULL
GROUP BY ALL
