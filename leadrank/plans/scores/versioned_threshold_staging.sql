-- uses: valid_predictions, staged_scores
WITH first_runs AS (
    FROM valid_predictions QUALIFY score_date = min(score_date) OVER (PARTITION BY model_version)
),
converters AS (
    SELECT model_version, max(propensity_score) AS score
    FROM first_runs
    JOIN leads USING (lead_id)
    WHERE converted = 1
    GROUP BY model_version, lead_id
),
cuts AS (
    SELECT
        model_version,
        list(score ORDER BY score DESC)[(count(*) * 50 + 99) // 100] AS t50,
        list(score ORDER BY score DESC)[(count(*) * 90 + 99) // 100] AS t90
    FROM converters
    GROUP BY model_version
)
SELECT
    lead_id,
    model_version,
    propensity_score,
    coalesce(t50, 0.42) AS hot_cut,
    coalesce(t90, 0.18) AS warm_cut,
    CASE
        WHEN propensity_score >= hot_cut THEN 'HOT'
        WHEN propensity_score >= warm_cut THEN 'WARM'
        ELSE 'COLD'
    END AS lead_tier
FROM staged_scores
LEFT JOIN cuts USING (model_version)
