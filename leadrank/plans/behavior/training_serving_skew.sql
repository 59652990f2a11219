-- uses: behavior_history, behavior_snapshot
WITH compared (feature, in_history, in_snapshot) AS (
    VALUES
        ('w7d_n_events', 'w7d_n_events', 'w7d_n_events'),
        ('w30d_n_events', 'w30d_n_events', 'w30d_n_events'),
        ('w90d_n_events', 'w90d_n_events', 'w90d_n_events'),
        ('w7d_channel_diversity', 'w7d_channel_diversity', 'w7d_channel_diversity'),
        ('w30d_channel_diversity', 'w30d_channel_diversity', 'w30d_channel_diversity'),
        ('w90d_channel_diversity', 'w90d_channel_diversity', 'w90d_channel_diversity'),
        ('days_since_last_engagement', 'days_since_last_engagement', 'days_since_last_engagement'),
        ('answer_rate', 'answer_rate_all_time', 'answer_rate_90d')
),
trained AS (
    FROM (SELECT lead_id, COLUMNS(* EXCLUDE (lead_id))::DOUBLE FROM behavior_history)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (lead_id))))
),
served AS (
    FROM (SELECT lead_id, COLUMNS(* EXCLUDE (lead_id, score_date))::DOUBLE FROM behavior_snapshot)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (lead_id))))
),
both_sides AS (
    SELECT feature, t.lead_id, t.value AS trained_value, s.value AS served_value
    FROM compared
    JOIN trained t ON t.name = in_history
    JOIN served s ON s.name = in_snapshot AND s.lead_id = t.lead_id
)
SELECT
    feature,
    count(lead_id) AS n_leads,
    count(*) FILTER ((trained_value IS NULL) <> (served_value IS NULL)) AS n_one_null,
    count(*) FILTER (trained_value <> served_value) AS n_different,
    avg(abs(trained_value - served_value)) AS mean_abs_difference,
    max(abs(trained_value - served_value)) AS max_abs_difference
FROM compared
LEFT JOIN both_sides USING (feature)
GROUP BY feature
