-- uses: daily_call_lists, call_list, daily_calls
WITH hot AS (
    SELECT lead_id, list(DATE '2024-01-30' - score_date) AS days_back
    FROM daily_call_lists
    WHERE lead_tier = 'HOT'
    GROUP BY lead_id
),
streaks AS (
    SELECT lead_id, list_min([n FOR n IN range(11) IF NOT list_contains(days_back, n)]) AS hot_days
    FROM hot
),
last_calls AS (
    SELECT lead_id, max(score_date) AS last_call_date
    FROM daily_calls
    WHERE score_date <= DATE '2024-01-30'
    GROUP BY lead_id
)
SELECT
    lead_id,
    broker_id,
    propensity_score,
    DATE '2024-01-31' - hot_days::INT AS hot_since,
    hot_days,
    last_call_date
FROM call_list
JOIN streaks USING (lead_id)
LEFT JOIN last_calls USING (lead_id)
WHERE hot_days >= 3 AND (last_call_date IS NULL OR last_call_date < hot_since)
