WITH lives AS (
    SELECT
        product_id,
        count(*) AS events,
        min(event_timestamp::DATE) AS first_date,
        max(event_timestamp::DATE) AS last_date
    FROM parsed_events
    WHERE product_id IS NOT NULL AND event_timestamp <= arrived_at
    GROUP BY product_id
)
SELECT
    *,
    ifnull((
        SELECT list(heir.product_id ORDER BY heir.product_id) FROM lives AS heir
        WHERE abs(heir.first_date - life.last_date) <= 1
            AND heir.first_date > life.first_date AND heir.last_date > life.last_date
    ), []) AS successors
FROM lives AS life
