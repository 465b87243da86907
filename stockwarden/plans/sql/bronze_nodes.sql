WITH trimmed AS (
    SELECT
        trim(COLUMNS('^(node_|zone|tier|parent_|timezone)'), ' '),
        COLUMNS('^(city|capacity_|lat|lon|operational_)')
    FROM parsed_nodes
),
judged AS (
    SELECT
        feed.*,
        master.city AS city_clean,
        (NOT regexp_full_match(feed.city, '[-A-Za-z \t\n\f\r]*')) IS TRUE AS flag_city_corrupt,
        (feed.node_type IN ('darkstore', 'regional_hub', 'mother_hub')) IS FALSE AS flag_invalid_node_type,
        (feed.node_type <> 'mother_hub' AND feed.parent_node_id IS NOT NULL AND parent.node_id IS NULL) IS TRUE
            AS flag_orphaned_node,
        (
            feed.capacity_cold_units::BIGINT + feed.capacity_beverage_units + feed.capacity_dry_units
            > feed.capacity_units
        ) IS TRUE AS flag_capacity_overflow,
        feed.lat IS NULL OR feed.lon IS NULL AS flag_missing_coordinates,
        NOT flag_missing_coordinates AND NOT (feed.lat BETWEEN 8.4 AND 37.6 AND feed.lon BETWEEN 68 AND 97.5)
            AS flag_out_of_india
    FROM trimmed AS feed
    LEFT JOIN dim_node AS master ON master.node_id = feed.node_id
    LEFT JOIN dim_node AS parent ON parent.node_id = feed.parent_node_id
)
SELECT *, list_bool_or([*COLUMNS('^flag_')]) AS any_flag FROM judged
