-- Every prediction document with its fields and the outcome of validation.
WITH documents AS (
    SELECT CASE WHEN json_valid(prediction) THEN prediction END AS document FROM raw_predictions
),
fields AS (
    SELECT
        coalesce(json_type(document) = 'OBJECT', false) AS is_object,
        CASE WHEN json_type(document, '$.lead_id') NOT IN ('OBJECT', 'ARRAY')
            THEN json_extract_string(document, '$.lead_id') END AS lead_id,
        CASE WHEN json_type(document, '$.score') NOT IN ('OBJECT', 'ARRAY')
            THEN json_extract_string(document, '$.score') END AS score,
        CASE WHEN json_type(document, '$.model_version') NOT IN ('OBJECT', 'ARRAY')
            THEN json_extract_string(document, '$.model_version') END AS model_version,
        CASE WHEN json_type(document, '$.score_timestamp') NOT IN ('OBJECT', 'ARRAY')
            THEN json_extract_string(document, '$.score_timestamp') END AS stamp
    FROM documents
),
typed AS (
    SELECT
        is_object,
        lead_id,
        model_version,
        CASE WHEN regexp_full_match(score, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(score AS DOUBLE) END AS raw_score,
        regexp_extract(
            stamp,
            '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?)'
                || '(?:Z|([+-])(\d\d)(?::?(\d\d))?)?$',
            ['wall_time', 'sign', 'hours', 'minutes']
        ) AS piece,
        try_cast(piece['wall_time'] AS TIMESTAMP) - to_minutes(
            CASE piece['sign'] WHEN '-' THEN -1 ELSE 1 END * (
                60 * coalesce(try_cast(piece['hours'] AS INT), 0)
                + coalesce(try_cast(piece['minutes'] AS INT), 0)
            )
        ) AS scored_at
    FROM fields
)
SELECT
    lead_id,
    raw_score,
    model_version,
    scored_at,
    scored_at::DATE AS score_date,
    CASE
        WHEN NOT is_object THEN 'NOT_JSON'
        WHEN scored_at IS NULL THEN 'NO_TIMESTAMP'
        WHEN lead_id IS NULL THEN 'NO_LEAD'
        WHEN raw_score IS NULL THEN 'NO_SCORE'
        WHEN raw_score NOT BETWEEN -0.01 AND 1.01 THEN 'OUT_OF_RANGE'
        ELSE 'VALID'
    END AS outcome
FROM typed
