WITH cut AS (
    SELECT
        line_id,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){5}') AS well_formed,
        [
            nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS field
    FROM lead_csv_lines
    WHERE line_text NOT IN (
        '', 'lead_id,last_contact_date,n_contacts_total,total_premium_brl,converted'
    )
),
judged AS (
    SELECT
        *,
        well_formed
        AND field[1] IS NOT NULL
        AND (field[2] IS NULL OR (
            regexp_full_match(field[2], '\d{4}-\d\d-\d\d')
            AND coalesce(try_cast(field[2] AS DATE) >= DATE '0001-01-01', false)
        ))
        AND (field[3] IS NULL OR (
            regexp_full_match(field[3], '-?\d+') AND try_cast(field[3] AS BIGINT) IS NOT NULL
        ))
        AND (field[4] IS NULL OR regexp_full_match(field[4], '-?\d+(\.\d+)?'))
        AND (field[5] IS NULL OR field[5] IN ('0', '1')) AS accepted
    FROM cut
)
SELECT
    line_id,
    accepted,
    CASE WHEN accepted THEN field[1] END AS lead_id,
    CASE WHEN accepted THEN try_cast(field[2] AS DATE) END AS last_contact_date,
    CASE WHEN accepted THEN try_cast(field[3] AS BIGINT) END AS n_contacts_total,
    CASE WHEN accepted THEN try_cast(field[4] AS DOUBLE) END AS total_premium_brl,
    CASE WHEN accepted THEN try_cast(field[5] AS INT) END AS converted
FROM judged
