WITH renamed AS (
    SELECT *, if(product_id = 'PROD_001_OLD_SKU', 'PROD_001', product_id) AS current_id FROM parsed_events
),
judged AS (
    SELECT
        renamed.*,
        (event_type = 'inbound_transfer' AND units_transferred < 10 AND edi = 'email_manual') IS TRUE AS in_cases
    FROM renamed
    LEFT JOIN product_formats ON product_formats.product_id = current_id
)
SELECT
    event_id, node_id, event_timestamp,
    judged.product_id AS product_id_original,
    current_id AS product_id,
    judged.product_id IS DISTINCT FROM current_id AS sku_migrated,
    judged.units_transferred AS units_transferred_original,
    judged.units_transferred::BIGINT * if(in_cases, 24, 1) AS units_transferred,
    in_cases AS cases_converted,
    judged.stock_on_hand AS stock_on_hand_original,
    if(judged.stock_on_hand < 0, 0, judged.stock_on_hand) AS stock_on_hand,
    (judged.stock_on_hand < 0) IS TRUE AS stock_adjustment_error
FROM judged
