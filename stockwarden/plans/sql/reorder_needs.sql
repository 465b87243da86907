WITH targeted AS (
    SELECT
        node_id, product_id, stock, reorder_point_units,
        floor(capacity_units::BIGINT * 8 / (SELECT 10 * count(*) FROM dim_product))::BIGINT AS target
    FROM open_shelves
)
SELECT *, target - stock AS need FROM targeted WHERE stock < reorder_point_units AND need > 0
