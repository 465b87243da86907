SELECT
    event_id, event_type, node_id, product_id, event_timestamp, stock_on_hand,
    flag_ghost_inventory, flag_reverse_logistics_void, flag_lateral_orphan, flag_negative_stock
FROM single_event_flags
