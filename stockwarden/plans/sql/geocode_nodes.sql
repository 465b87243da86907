SELECT
    node_id,
    CASE WHEN by_zone.lat IS NOT NULL THEN 'zone' WHEN by_city.lat IS NOT NULL THEN 'city' ELSE 'none' END
        AS matched_by,
    ifnull(by_zone.lat, by_city.lat) AS place_lat,
    ifnull(by_zone.lon, by_city.lon) AS place_lon
FROM dim_node
LEFT JOIN place_coordinates AS by_zone ON by_zone.place_name = zone
LEFT JOIN place_coordinates AS by_city ON by_city.place_name = city
