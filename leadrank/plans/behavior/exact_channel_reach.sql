SELECT
    day::DATE AS score_date,
    window_days,
    channel,
    count(*) AS n_events,
    count(DISTINCT lead_id) AS n_leads
FROM (
    SELECT day, unnest([7, 30, 90]) AS window_days
    FROM generate_series(DATE '2024-01-21', DATE '2024-01-30', INTERVAL 1 DAY) calendar (day)
)
JOIN lead_events ON event_date BETWEEN day::DATE - window_days AND day::DATE
WHERE lead_id IS NOT NULL AND channel IS NOT NULL
GROUP BY ALL
