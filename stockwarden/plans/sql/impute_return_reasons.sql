WITH returned AS (
    SELECT *, (units_rto > 0 AND rto_reason IS NULL) IS TRUE AS imputed
    FROM parsed_events
    LEFT JOIN dim_product USING (product_id)
    WHERE event_type = 'rto_return'
),
commonest AS (
    SELECT node_id, category, rto_reason AS usual
    FROM returned
    WHERE rto_reason IS NOT NULL
    GROUP BY node_id, category, rto_reason
    QUALIFY row_number() OVER (PARTITION BY node_id, category ORDER BY count(*) DESC, rto_reason) = 1
)
SELECT
    event_id, node_id, product_id, category, units_rto,
    if(imputed, ifnull(usual, 'unknown'), rto_reason) AS rto_reason,
    imputed
FROM returned
LEFT JOIN commonest USING (node_id, category)
