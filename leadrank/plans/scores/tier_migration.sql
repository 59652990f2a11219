-- uses: daily_scores
SELECT
    score_date,
    coalesce(earlier.lead_tier, 'NONE') AS from_tier,
    coalesce(later.lead_tier, 'NONE') AS to_tier,
    count(*) AS n_leads,
    avg(abs(later.score - earlier.score)) AS mean_abs_change
FROM daily_scores later
FULL JOIN (SELECT * REPLACE (score_date + 1 AS score_date) FROM daily_scores) earlier
    USING (score_date, lead_id)
WHERE score_date BETWEEN DATE '2024-01-22' AND DATE '2024-01-30'
GROUP BY ALL
