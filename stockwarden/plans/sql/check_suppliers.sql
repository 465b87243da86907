WITH judged AS (
    SELECT
        s.supplier_id AS id,
        regexp_full_match(s.supplier_id, 'SUP_[0-9]{3}') AS supplier_id,
        COLUMNS('^(supplier_name|city|categories_supplied|serves_mother_hub_ids)$') IS NOT NULL,
        s.edi_format IN ('API', 'SFTP_CSV', 'SFTP_XML', 'email_manual') AS edi_format,
        s.data_quality_score BETWEEN 0 AND 1 AS data_quality_score,
        s.onboarded_date <= DATE '2025-12-01' AS onboarded_date,
        (
            (s.edi_format = 'API' AND s.data_quality_score >= 0 AND s.data_quality_score < 0.60)
            OR (s.edi_format = 'email_manual' AND s.data_quality_score > 0.60 AND s.data_quality_score <= 1)
        ) IS NOT TRUE AS score_for_format
    FROM dim_supplier AS s
)
SELECT id AS supplier_id, rule
FROM judged UNPIVOT INCLUDE NULLS (kept FOR rule IN (* EXCLUDE (id)))
WHERE kept IS NOT TRUE
