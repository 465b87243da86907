-- The typed events that can be identified.
SELECT * EXCLUDE (rejection_reason) FROM judged_events WHERE rejection_reason IS NULL
