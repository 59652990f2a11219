SELECT
    lead_id,
    event_date + days_later::INT AS window_end,
    count(*) AS n_engagements,
    count(*) FILTER (event_type = 'QUOTE_VIEWED') AS n_quotes_viewed
FROM (SELECT *, unnest(range(8)) AS days_later FROM lead_events)
WHERE lead_id IS NOT NULL
    AND event_date IS NOT NULL
    AND event_type IN ('CALL_ANSWERED', 'QUOTE_VIEWED', 'EMAIL_CLICKED', 'PORTAL_LOGIN')
GROUP BY lead_id, window_end
HAVING count(*) >= 5
