-- uses: daily_call_lists
WITH queued AS (
    SELECT lead_id, broker_id, assigned_to, lead_tier, broker_priority_rank
    FROM daily_call_lists
    WHERE score_date = DATE '2024-01-29'
),
wanted AS (
    SELECT lead_id, broker_id, assigned_to, lead_tier, broker_priority_rank
    FROM daily_call_lists
    WHERE score_date = DATE '2024-01-30'
)
SELECT
    lead_id,
    CASE WHEN lead_id IN (SELECT lead_id FROM queued) THEN 'UPDATE' ELSE 'INSERT' END
        AS change_type,
    * EXCLUDE (lead_id)
FROM (FROM wanted EXCEPT FROM queued)
UNION ALL
SELECT lead_id, 'DELETE', * EXCLUDE (lead_id) FROM queued ANTI JOIN wanted USING (lead_id)
