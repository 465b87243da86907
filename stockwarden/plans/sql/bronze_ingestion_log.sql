SELECT
    (SELECT count(*) FROM raw_events) AS input_rows,
    (SELECT count(*) FROM bronze_rejected_events) AS rejected_rows,
    count(*) AS bronze_rows,
    count(*) FILTER (any_flag) AS flagged_rows,
    count(*) FILTER (NOT any_flag) AS clean_rows,
    count(nullif(COLUMNS('^flag_(.*)'), false)) AS 'cnt_\1'
FROM (SELECT * EXCLUDE (flag_count) FROM bronze_events)
