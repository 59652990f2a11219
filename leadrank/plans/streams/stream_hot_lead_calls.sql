-- uses: daily_scores, daily_calls
SELECT
    hot.lead_id,
    hot.score_date,
    coalesce(sum(made.n_calls), 0)::BIGINT AS n_calls,
    coalesce(sum(made.n_answered), 0)::BIGINT AS n_answered,
    min(made.score_date) AS first_call_date
FROM daily_scores hot
LEFT JOIN daily_calls made
    ON made.lead_id = hot.lead_id AND made.score_date BETWEEN hot.score_date AND hot.score_date + 1
WHERE hot.lead_tier = 'HOT'
GROUP BY hot.lead_id, hot.score_date
