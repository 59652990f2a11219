-- uses: judged_predictions
SELECT
    lead_id,
    greatest(0, least(raw_score, 1)) AS propensity_score,
    model_version,
    score_date,
    CASE WHEN raw_score >= 0.42 THEN 'HOT' WHEN raw_score >= 0.18 THEN 'WARM' ELSE 'COLD' END
        AS lead_tier,
    scored_at
FROM judged_predictions
WHERE outcome = 'VALID'
