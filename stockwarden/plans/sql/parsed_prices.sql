-- Each revenue line once, with its price read as an exact number and, whatever its size, as a double.
SELECT DISTINCT
    *,
    CASE WHEN regexp_full_match(unit_price, ' *[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+)([eE][+-]?[0-9]+)? *')
        THEN replace(unit_price, ',', '.') END AS number,
    TRY_CAST(number AS DECIMAL(30, 12)) AS price,
    TRY_CAST(number AS DOUBLE) AS rough_price
FROM revenue_lines
