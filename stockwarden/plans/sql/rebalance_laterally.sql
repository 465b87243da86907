WITH shelves AS (
    SELECT *, stock - 2 * reorder_point_units::BIGINT AS surplus FROM open_shelves WHERE reorder_point_units > 0
),
donors AS (
    SELECT *, row_number() OVER (PARTITION BY parent_node_id, product_id ORDER BY node_id) AS turn
    FROM shelves WHERE surplus >= 20
),
receivers AS (
    SELECT *, row_number() OVER (PARTITION BY parent_node_id, product_id ORDER BY node_id) AS turn
    FROM shelves WHERE stock < reorder_point_units
)
SELECT
    donors.node_id AS source_node, product_id, parent_node_id, donors.surplus,
    donors.surplus // 2 AS units,
    receivers.node_id AS destination_node
FROM donors
JOIN receivers USING (parent_node_id, product_id, turn)
