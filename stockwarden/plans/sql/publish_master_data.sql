SELECT
    store.node_id AS darkstore_id,
    ifnull(store.zone, '') AS darkstore_zone,
    store.city AS darkstore_city,
    store.tier,
    regional.node_id AS regional_hub_id,
    regional.city AS regional_hub_city,
    mother.node_id AS mother_hub_id,
    ifnull(mother.zone, '') AS mother_hub_zone
FROM dim_node AS store
JOIN dim_node AS regional ON regional.node_id = store.parent_node_id
JOIN dim_node AS mother ON mother.node_id = regional.parent_node_id
WHERE store.node_type = 'darkstore'
    AND store.tier IN ('metropolitan', 'tier_1', 'tier_2')
    AND list_unique([store.node_id, regional.node_id, mother.node_id]) = 3
