-- uses: valid_predictions
SELECT * EXCLUDE (scored_at) FROM valid_predictions
