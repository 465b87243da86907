SELECT * EXCLUDE (arrived_at) FROM judged_events WHERE rejection_reason IS NOT NULL
