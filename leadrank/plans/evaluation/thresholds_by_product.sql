-- uses: scored_leads, leads_by_run_date
WITH curves AS (
    SELECT
        product_target,
        score,
        converted,
        sum(converted) OVER best_first / nullif(sum(converted) OVER campaign, 0) AS capture_share,
        row_number() OVER best_first / count(*) OVER campaign AS leads_share
    FROM scored_leads
    LEFT JOIN (FROM leads_by_run_date WHERE score_date = DATE '2024-01-30') USING (lead_id)
    WINDOW
        campaign AS (PARTITION BY product_target),
        best_first AS (PARTITION BY product_target ORDER BY score DESC, lead_id)
)
SELECT
    product_target,
    count(*) AS n_leads,
    arg_min(score, leads_share) FILTER (capture_share >= 0.50) AS t50,
    arg_min(score, leads_share) FILTER (capture_share >= 0.90) AS t90,
    arg_min(score, leads_share) FILTER (capture_share >= 0.95) AS t95,
    avg(converted) AS base_rate,
    min(leads_share) FILTER (capture_share >= 0.50) AS leads_at_t50,
    min(leads_share) FILTER (capture_share >= 0.90) AS leads_at_t90,
    min(leads_share) FILTER (capture_share >= 0.95) AS leads_at_t95
FROM curves
GROUP BY product_target
