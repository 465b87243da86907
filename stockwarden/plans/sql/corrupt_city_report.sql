SELECT node_id, city, city_clean, node_type, tier FROM bronze_nodes WHERE flag_city_corrupt
