-- uses: daily_scores
SELECT lead_id, score AS propensity_score, 'best' AS model_version, score_date, lead_tier
FROM daily_scores
WHERE score_date = DATE '2024-01-30'
