SELECT
    event_date,
    count(*) AS n_events,
    count(DISTINCT lead_id) AS n_leads,
    count(*) FILTER (loaded_at::DATE > event_date) AS n_late
FROM lead_events
GROUP BY event_date
