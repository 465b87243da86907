WITH billed AS (
    SELECT
        line_id, sale_date, node_id, product_id, units,
        TRY_CAST(round(price, 2) AS DECIMAL(18, 2)) AS billed_price,
        (
            edi = 'sftp_xml' AND base_price > 0 AND isfinite(base_price)
            AND billed_price > TRY_CAST(base_price::VARCHAR AS DECIMAL(30, 6)) * 1.10
        ) IS TRUE AS tax_removed
    FROM parsed_prices
    LEFT JOIN dim_product USING (product_id)
    LEFT JOIN product_formats USING (product_id)
)
SELECT
    *,
    -- Whole hundredths, because DuckDB divides decimals as doubles.
    if(tax_removed, (((billed_price::DECIMAL(38, 2) * 10000)::HUGEINT + 59) // 118)::DECIMAL(30, 0) * 0.01, billed_price)
        ::DECIMAL(18, 2) AS net_price,
    (units * net_price::DECIMAL(28, 2))::DECIMAL(38, 2) AS net_revenue,
    (units * billed_price::DECIMAL(28, 2) - net_revenue)::DECIMAL(38, 2) AS tax_amount
FROM billed
