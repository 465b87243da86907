WITH latest AS (
    SELECT DISTINCT ON (node_id, product_id)
        node_id, product_id, event_timestamp AS reported_at, stock_on_hand AS reported_stock
    FROM stock_reports
    ORDER BY event_timestamp DESC, event_id DESC NULLS LAST, stock_on_hand DESC
)
SELECT
    node_id, product_id, reported_at, reported_stock,
    (ifnull(any_value(stock), 0) + ifnull(sum(stock_change) FILTER (event_timestamp <= reported_at), 0))::BIGINT
        AS book_stock,
    book_stock - reported_stock AS divergence
FROM latest
LEFT JOIN opening_stock USING (node_id, product_id)
LEFT JOIN stock_legs USING (node_id, product_id)
GROUP BY node_id, product_id, reported_at, reported_stock
