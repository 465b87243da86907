SELECT
    product_id, supplier_id, reorder_point_units,
    count(*) AS transfers,
    count(*) FILTER (units_transferred % 24 = 0) AS case_multiples,
    avg(units_transferred) AS mean_units,
    sum(case_multiples) OVER (PARTITION BY supplier_id) / sum(transfers) OVER (PARTITION BY supplier_id)
        AS supplier_case_share
FROM parsed_events
JOIN dim_product USING (product_id)
WHERE event_type = 'inbound_transfer' AND units_transferred > 0 AND supplier_id IS NOT NULL
GROUP BY product_id, supplier_id, reorder_point_units
