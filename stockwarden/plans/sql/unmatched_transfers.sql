SELECT event_id, node_id, source_node, product_id, event_timestamp, units_transferred
FROM parsed_events AS receipt
WHERE event_type = 'inbound_transfer'
    AND source_node IS NOT NULL AND product_id IS NOT NULL AND event_timestamp IS NOT NULL
    AND NOT EXISTS (
        SELECT 1 FROM hub_dispatches AS sent
        WHERE sent.source_node = receipt.source_node
            AND if(sent.product_id = 'PROD_001_OLD_SKU', 'PROD_001', sent.product_id)
                = if(receipt.product_id = 'PROD_001_OLD_SKU', 'PROD_001', receipt.product_id)
            AND dispatched_at::DATE = event_timestamp::DATE
            AND dispatched_at::TIME BETWEEN TIME '03:00:00' AND TIME '06:00:00'
            AND (sent.destination_node IS NULL OR sent.destination_node = receipt.node_id)
    )
