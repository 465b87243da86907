SELECT
    node_type,
    count(*) AS nodes,
    count(*) FILTER (any_flag) AS flagged,
    count(*) FILTER (flag_city_corrupt) AS corrupt_city,
    count(*) FILTER (flag_orphaned_node) AS orphaned
FROM bronze_nodes
GROUP BY node_type
