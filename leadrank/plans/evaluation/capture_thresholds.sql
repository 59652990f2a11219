-- uses: gains_curve
SELECT
    arg_min(score, leads_share) FILTER (capture_share >= 0.50) AS t50,
    arg_min(score, leads_share) FILTER (capture_share >= 0.90) AS t90,
    arg_min(score, leads_share) FILTER (capture_share >= 0.95) AS t95,
    avg(converted) AS base_rate,
    min(leads_share) FILTER (capture_share >= 0.50) AS leads_at_t50,
    min(leads_share) FILTER (capture_share >= 0.90) AS leads_at_t90,
    min(leads_share) FILTER (capture_share >= 0.95) AS leads_at_t95
FROM gains_curve
