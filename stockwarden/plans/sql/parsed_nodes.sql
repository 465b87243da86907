-- Every row of the node feed with its numbers and date read from text.
WITH texts AS (
    SELECT *, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *' AS number FROM raw_nodes
)
SELECT
    node_id, node_type, node_name, city, zone, zone_type, tier, parent_node_id,
    CASE WHEN regexp_full_match(COLUMNS('^capacity_'), number)
        THEN TRY_CAST(COLUMNS('^capacity_') AS INT) END,
    CASE WHEN regexp_full_match(lat, number) AND isfinite(TRY_CAST(lat AS DOUBLE))
        THEN TRY_CAST(lat AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(lon, number) AND isfinite(TRY_CAST(lon AS DOUBLE))
        THEN TRY_CAST(lon AS DOUBLE) END AS lon,
    timezone,
    CASE WHEN regexp_full_match(operational_since, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
        THEN TRY_CAST(trim(operational_since) AS DATE) END AS operational_since
FROM texts
