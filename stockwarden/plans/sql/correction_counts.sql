SELECT ts_correction_applied, count(*) AS events FROM silver_events GROUP BY ALL
