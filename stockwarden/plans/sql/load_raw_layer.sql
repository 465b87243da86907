WITH cells AS (
    SELECT 'raw_events' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_events) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'raw_nodes', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_nodes) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'dim_node', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_node) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'dim_scanner', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_scanner) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'dim_product', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_product) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'dim_supplier', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_supplier) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
)
SELECT
    table_name,
    column_name,
    count(cells.column_name) AS row_count,
    row_count - count(nullif(cell, '')) AS null_count,
    if(data_type = 'VARCHAR', ifnull(sum(length(cell)), 0), NULL)::BIGINT AS char_count
FROM information_schema.columns
LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('raw_events', 'raw_nodes', 'dim_node', 'dim_scanner', 'dim_product', 'dim_supplier')
GROUP BY table_name, column_name, data_type
