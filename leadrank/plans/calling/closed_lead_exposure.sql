-- uses: daily_call_lists, leads_by_run_date, daily_calls
SELECT
    score_date,
    lead_id,
    upper(trim(status, ' ')) AS closed_status,
    listed.broker_id,
    lead_tier,
    coalesce(n_calls, 0) AS n_calls
FROM daily_call_lists listed
JOIN leads_by_run_date USING (score_date, lead_id)
LEFT JOIN daily_calls USING (score_date, lead_id)
WHERE closed_status IN ('DISQUALIFIED', 'CONVERTED', 'OPTED_OUT')
    AND regexp_full_match(status, '[ A-Za-z_]+')
