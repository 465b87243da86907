WITH judged AS (
    SELECT
        store.node_id AS darkstore_id,
        regional.node_id IS NULL AS unknown_regional_hub,
        regional.node_id IS NOT NULL AND mother.node_id IS NULL AS unknown_mother_hub,
        store.node_id IN (regional.node_id, mother.node_id) OR regional.node_id = mother.node_id AS "cycle",
        store.tier NOT IN ('metropolitan', 'tier_1', 'tier_2') AS unknown_tier
    FROM dim_node AS store
    LEFT JOIN dim_node AS regional ON regional.node_id = store.parent_node_id
    LEFT JOIN dim_node AS mother ON mother.node_id = regional.parent_node_id
    WHERE store.node_type = 'darkstore'
)
SELECT darkstore_id, problem
FROM judged UNPIVOT (broken FOR problem IN (* EXCLUDE (darkstore_id)))
WHERE broken
