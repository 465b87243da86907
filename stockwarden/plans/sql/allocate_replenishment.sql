WITH RECURSIVE queue AS (
    SELECT
        asking.node_id, asking.product_id, need,
        regional.node_id AS regional_id,
        mother.node_id AS mother_id,
        least(need, ifnull(held.stock, 0) + need - sum(need) OVER in_turn) AS from_regional
    FROM reorder_needs AS asking
    JOIN dim_node AS store ON store.node_id = asking.node_id
    JOIN dim_node AS regional ON regional.node_id = store.parent_node_id AND regional.node_type = 'regional_hub'
    JOIN dim_node AS mother ON mother.node_id = regional.parent_node_id AND mother.node_type = 'mother_hub'
    LEFT JOIN opening_stock AS held ON held.node_id = regional.node_id AND held.product_id = asking.product_id
    WINDOW in_turn AS (PARTITION BY regional.node_id, asking.product_id ORDER BY asking.node_id)
),
passed_on AS (
    SELECT *, row_number() OVER (PARTITION BY mother_id, product_id ORDER BY node_id) AS turn
    FROM queue
    WHERE from_regional <= 0
),
turns AS (
    SELECT node_id AS mother_id, product_id, 0::BIGINT AS turn, stock AS remaining, NULL::VARCHAR AS served
    FROM opening_stock
    UNION ALL
    SELECT
        mother_id, product_id, passed_on.turn,
        remaining - if(need <= remaining, need, 0),
        if(need <= remaining, node_id, NULL)
    FROM turns
    JOIN passed_on USING (mother_id, product_id)
    WHERE passed_on.turn = turns.turn + 1
),
grants AS (
    SELECT node_id, product_id, regional_id AS source_node, from_regional AS part FROM queue WHERE part > 0
    UNION ALL
    SELECT served, product_id, mother_id, NULL FROM turns WHERE served IS NOT NULL
)
SELECT node_id, product_id, need, source_node, if(source_node IS NULL, 0, ifnull(part, need))::BIGINT AS allocated
FROM reorder_needs
LEFT JOIN grants USING (node_id, product_id)
