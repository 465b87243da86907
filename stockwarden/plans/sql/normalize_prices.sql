SELECT
    line_id,
    product_id,
    line.unit_price AS unit_price_raw,
    TRY_CAST(round(price, 2) AS DECIMAL(18, 2)) AS unit_price,
    contains(line.unit_price, ',') IS TRUE AS had_comma,
    (TRY_CAST(round(price, 2) AS DECIMAL(18, 2)) <> price) IS TRUE AS excess_precision
FROM parsed_prices AS line
