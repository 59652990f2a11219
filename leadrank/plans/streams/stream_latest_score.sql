-- uses: valid_predictions
SELECT * EXCLUDE (scored_at)
FROM valid_predictions
QUALIFY 1 = row_number() OVER (
    PARTITION BY lead_id ORDER BY scored_at DESC, propensity_score DESC, model_version NULLS LAST
)
