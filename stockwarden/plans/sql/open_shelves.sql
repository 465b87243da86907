-- The opening stock of catalogued products at stores that are open on the first day.
SELECT *
FROM opening_stock
JOIN dim_node USING (node_id)
JOIN dim_product USING (product_id)
WHERE node_type = 'darkstore' AND operational_since <= DATE '2025-12-01'
