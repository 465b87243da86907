-- Every node on every date of the business window.
SELECT *, unnest(generate_series(DATE '2025-12-01', DATE '2026-06-30', INTERVAL 1 DAY))::DATE AS business_date
FROM dim_node
