-- uses: dedup_candidates, daily_top_arguments, behavior_backfill
SELECT
    lead_id, customer_name, uf, customer_segment, broker_id, assigned_to,
    propensity_score, lead_tier, model_version, product_target,
    coalesce(top_arguments, []) AS top_arguments,
    coalesce(max_argument_relevance, 0) AS max_argument_relevance,
    engagement_score, days_since_last_engagement, answer_rate_90d, w30d_n_events,
    rank() OVER (PARTITION BY score_date, broker_id ORDER BY propensity_score DESC)
        AS broker_priority_rank,
    CASE
        WHEN answer_rate_90d >= 0.5 THEN 'MORNING'
        WHEN days_since_last_engagement <= 3 THEN 'AFTERNOON'
        ELSE 'ANY'
    END AS suggested_call_window,
    score_date
FROM dedup_candidates
LEFT JOIN daily_top_arguments USING (score_date, lead_id)
LEFT JOIN behavior_backfill USING (score_date, lead_id)
WHERE wins AND lead_tier <> 'COLD' AND score_date BETWEEN DATE '2024-01-21' AND DATE '2024-01-30'
