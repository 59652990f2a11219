-- uses: events_by_run_date
WITH valued AS (
    SELECT
        score_date,
        lead_id,
        loaded_at::DATE <= score_date AS on_time,
        CASE event_type WHEN 'CALL_ANSWERED' THEN 1 WHEN 'CALL_MISSED' THEN 0 END AS answered,
        3 * (age <= 7)::INT + (age <= 30)::INT * (2 + CASE event_type
            WHEN 'CALL_ANSWERED' THEN 5 WHEN 'QUOTE_VIEWED' THEN 8 WHEN 'EMAIL_CLICKED' THEN 4
            ELSE 0
        END) AS points
    FROM events_by_run_date
)
SELECT
    score_date,
    lead_id,
    count(*) FILTER (on_time) AS n_events_then,
    count(*) AS n_events_now,
    least(100, coalesce(sum(points) FILTER (on_time), 0))::DOUBLE AS engagement_then,
    least(100, sum(points))::DOUBLE AS engagement_now,
    coalesce(avg(answered) FILTER (on_time), 0) AS answer_rate_then,
    coalesce(avg(answered), 0) AS answer_rate_now
FROM valued
GROUP BY score_date, lead_id
HAVING NOT bool_and(on_time)
