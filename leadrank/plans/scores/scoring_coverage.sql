-- uses: daily_scores, leads_by_run_date
SELECT
    day::DATE AS score_date,
    count(*) FILTER (active) AS n_active,
    count(score) AS n_scored,
    count(*) FILTER (active AND score IS NULL) AS n_missed,
    count(score) FILTER (NOT active) AS n_inactive,
    count(score) FILTER (active IS NULL) AS n_unknown,
    count(*) FILTER (n_documents > 1) AS n_rescored
FROM generate_series(DATE '2024-01-21', DATE '2024-01-30', INTERVAL 1 DAY) calendar (day)
LEFT JOIN (FROM daily_scores FULL JOIN leads_by_run_date USING (score_date, lead_id)) seen
    ON seen.score_date = day::DATE
GROUP BY day
