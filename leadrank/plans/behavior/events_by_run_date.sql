-- uses: leads_by_run_date
SELECT a.score_date, e.*, a.score_date - e.event_date AS age
FROM leads_by_run_date a
JOIN lead_events e
    ON e.lead_id = a.lead_id AND e.event_date BETWEEN a.score_date - 90 AND a.score_date
WHERE a.active AND a.score_date BETWEEN DATE '2024-01-21' AND DATE '2024-01-30'
