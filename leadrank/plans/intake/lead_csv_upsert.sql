-- uses: lead_csv_ingest
FROM (
    SELECT
        * REPLACE (if(isnan(total_premium_brl), NULL, total_premium_brl) AS total_premium_brl),
        NULL::BIGINT AS source_line_id
    FROM leads
    UNION ALL
    SELECT * EXCLUDE (line_id, accepted), line_id FROM lead_csv_ingest WHERE accepted
)
QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY source_line_id DESC NULLS LAST) = 1
