-- uses: behavior_snapshot, staged_scores, call_list
WITH published (output_name, lead_id, lead_tier, score) AS (
    SELECT 'behavior_snapshot', lead_id, NULL, engagement_score FROM behavior_snapshot
    UNION ALL SELECT 'staged_scores', lead_id, lead_tier, propensity_score FROM staged_scores
    UNION ALL SELECT 'call_list', lead_id, lead_tier, propensity_score FROM call_list
)
SELECT
    output_name,
    count(lead_id) AS n_rows,
    count(DISTINCT lead_id) AS n_leads,
    count(*) FILTER (lead_tier = 'HOT') AS n_hot,
    count(*) FILTER (lead_tier = 'WARM') AS n_warm,
    coalesce(sum(score), 0) AS score_sum
FROM (SELECT unnest(['behavior_snapshot', 'staged_scores', 'call_list']) AS output_name)
LEFT JOIN published USING (output_name)
GROUP BY output_name
