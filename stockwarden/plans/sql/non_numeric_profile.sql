WITH fields AS (
    SELECT unnest(['units_sold', 'units_rto', 'units_transferred', 'stock_on_hand', 'processing_lag_hours'])
        AS column_name
),
cells AS (
    SELECT
        column_name,
        cell,
        NOT regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') AS odd
    FROM raw_events
    UNPIVOT (cell FOR column_name IN (units_sold, units_rto, units_transferred, stock_on_hand, processing_lag_hours))
    WHERE cell <> ''
)
SELECT
    column_name,
    count(cell) AS present,
    count(*) FILTER (odd) AS non_numeric,
    count(*) FILTER (cell ILIKE '% units%') AS with_units_suffix,
    ifnull(list_sort(list(DISTINCT cell) FILTER (odd))[:10], []) AS samples
FROM fields
LEFT JOIN cells USING (column_name)
GROUP BY column_name
