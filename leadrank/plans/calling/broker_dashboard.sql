-- uses: leads_by_run_date, call_list
SELECT
    portfolio.broker_id,
    count(*) AS n_portfolio,
    count(*) FILTER (active) AS n_active,
    count(lead_tier) AS n_listed,
    count(*) FILTER (lead_tier = 'HOT') AS n_hot,
    count(*) FILTER (suggested_call_window = 'MORNING') AS n_morning,
    count(*) FILTER (len(top_arguments) = 0) AS n_without_arguments,
    coalesce(sum(propensity_score), 0) AS score_sum,
    avg(engagement_score) AS mean_engagement
FROM leads_by_run_date portfolio
LEFT JOIN call_list USING (score_date, lead_id)
WHERE score_date = DATE '2024-01-30'
GROUP BY portfolio.broker_id
