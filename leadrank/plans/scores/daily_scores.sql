-- uses: valid_predictions
SELECT
    score_date,
    lead_id,
    max(propensity_score) AS score,
    arg_max(lead_tier, propensity_score) AS lead_tier,
    count(*) AS n_documents
FROM valid_predictions
GROUP BY score_date, lead_id
