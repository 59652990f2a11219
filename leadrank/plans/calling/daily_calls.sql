-- The calls made to each lead on each day.
SELECT
    event_date AS score_date,
    lead_id,
    count(*) AS n_calls,
    count(*) FILTER (event_type = 'CALL_ANSWERED') AS n_answered
FROM lead_events
WHERE event_type IN ('CALL_ANSWERED', 'CALL_MISSED')
GROUP BY event_date, lead_id
