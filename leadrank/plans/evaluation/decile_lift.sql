-- uses: gains_curve
SELECT
    (1 + 10 * (list_position - 1) // (SELECT count(*) FROM gains_curve))::INT AS decile,
    count(*) AS n_leads,
    count(*) FILTER (converted = 1) AS n_converted,
    min(score) AS min_score,
    max(score) AS max_score,
    avg(converted) / (SELECT nullif(avg(converted), 0) FROM gains_curve) AS lift,
    max(capture_share) AS cum_capture
FROM gains_curve
GROUP BY decile
