-- Every row of the scanner feed with its numbers and time read from text.
WITH texts AS (
    SELECT
        *,
        regexp_replace(units_sold, '(?i)\s*units\s*$', '') AS text_sold,
        units_rto AS text_returned,
        units_transferred AS text_transferred,
        stock_on_hand AS text_stock,
        replace(processing_lag_hours, ',', '.') AS text_lag
    FROM raw_events
),
well_formed AS (
    SELECT
        *,
        regexp_extract(COLUMNS('^text_(.*)'), '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1)
            AS 'number_\1',
        regexp_extract(
            event_timestamp,
            '^ *([0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3])(:[0-5][0-9]){2}(\.[0-9]{1,6})?)?) *$',
            1
        ) AS instant
    FROM texts
)
SELECT
    event_id,
    event_type,
    TRY_CAST(if(instant >= '0001', instant, NULL) AS TIMESTAMP) AS event_timestamp,
    node_id,
    device_id,
    product_id,
    units_sold AS units_sold_raw,
    TRY_CAST(number_sold AS BIGINT) AS units_sold,
    TRY_CAST(number_returned AS INT) AS units_rto,
    TRY_CAST(number_transferred AS INT) AS units_transferred,
    TRY_CAST(number_stock AS INT) AS stock_on_hand,
    source_node,
    destination_node,
    processing_lag_hours AS processing_lag_hours_raw,
    if(isfinite(TRY_CAST(number_lag AS DOUBLE)), TRY_CAST(number_lag AS DOUBLE), NULL) AS processing_lag_hours,
    rto_reason,
    session_id,
    arrived_at
FROM well_formed
