WITH cohorts AS (
    SELECT unnest([
        'dead_rtc', 'old_firmware', 'slow', 'degraded', 'high_failure', 'email_manual', 'sftp_xml', 'sftp_csv'
    ]) AS cohort
),
described AS (
    SELECT
        any_flag, dead_rtc, old_firmware, slow, degraded, high_failure,
        edi = 'email_manual' AS email_manual, edi = 'sftp_xml' AS sftp_xml, edi = 'sftp_csv' AS sftp_csv
    FROM bronze_events
    LEFT JOIN device_traits USING (device_id)
    LEFT JOIN product_formats USING (product_id)
),
membership AS (
    SELECT * FROM described UNPIVOT INCLUDE NULLS (inside FOR cohort IN (* EXCLUDE (any_flag)))
)
SELECT
    cohort,
    count(*) FILTER (inside) AS events,
    count(*) FILTER (inside AND any_flag) AS flagged_events,
    avg(any_flag::INT) FILTER (inside) AS flagged_share,
    avg(any_flag::INT) FILTER (inside IS NOT TRUE) AS outside_share
FROM cohorts
LEFT JOIN membership USING (cohort)
GROUP BY cohort
