-- uses: judged_predictions
SELECT score_date, outcome, count(*) AS n_rows FROM judged_predictions GROUP BY ALL
