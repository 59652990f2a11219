-- uses: daily_scores, capture_thresholds
WITH scaled AS (
    SELECT *, score::VARCHAR::DECIMAL(30, 22) * 1000000::DECIMAL(7, 0) AS millionths
    FROM daily_scores
    WHERE score_date = DATE '2024-01-30'
)
SELECT
    lead_id,
    CASE WHEN millionths - floor(millionths) = 0.5 AND floor(millionths) % 2 = 0
        THEN floor(millionths) ELSE round(millionths) END::DOUBLE / 1e6 AS propensity_score,
    CASE
        WHEN score >= (SELECT t50 FROM capture_thresholds) THEN 'HOT'
        WHEN score >= (SELECT t90 FROM capture_thresholds) THEN 'WARM'
        ELSE 'COLD'
    END AS lead_tier,
    score_date
FROM scaled
