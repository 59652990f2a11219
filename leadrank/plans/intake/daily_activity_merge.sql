SELECT
    lead_id,
    event_date,
    count(*) AS n_events,
    count(*) FILTER (event_type = 'CALL_ANSWERED') AS calls_answered,
    count(*) FILTER (event_type = 'CALL_MISSED') AS calls_missed,
    count(*) FILTER (
        event_type IN ('CALL_ANSWERED', 'QUOTE_VIEWED', 'EMAIL_CLICKED', 'PORTAL_LOGIN')
    ) AS n_engagements,
    count(DISTINCT channel) AS n_channels
FROM lead_events
WHERE lead_id IS NOT NULL AND event_date IS NOT NULL
GROUP BY lead_id, event_date
