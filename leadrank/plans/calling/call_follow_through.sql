-- uses: daily_call_lists, daily_calls
SELECT
    score_date,
    lead_tier,
    suggested_call_window,
    count(*) AS n_listed,
    count(*) FILTER (n_calls > 0) AS n_called,
    count(*) FILTER (n_answered > 0) AS n_reached,
    n_reached / nullif(n_called, 0) AS reach_rate
FROM daily_call_lists
LEFT JOIN daily_calls USING (score_date, lead_id)
GROUP BY score_date, lead_tier, suggested_call_window
