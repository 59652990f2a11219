-- uses: daily_scores
WITH days AS (
    SELECT
        score_date,
        count(*) AS n_leads,
        avg(score) AS mean_score,
        avg((lead_tier = 'HOT')::INT) AS hot_share,
        avg((lead_tier = 'WARM')::INT) AS warm_share
    FROM daily_scores
    GROUP BY score_date
),
bands AS (
    SELECT score_date, least(floor(10 * score), 9) AS band, count(*) AS n
    FROM daily_scores
    GROUP BY ALL
),
baseline AS (SELECT band, n FROM bands WHERE score_date = DATE '2024-01-21'),
shares AS (
    SELECT
        score_date,
        (coalesce(bands.n, 0) + 1) / (n_leads + 10) AS p,
        (coalesce(baseline.n, 0) + 1) / (SELECT coalesce(sum(n), 0) + 10 FROM baseline) AS q
    FROM (SELECT *, unnest(range(10)) AS band FROM days)
    LEFT JOIN bands USING (score_date, band)
    LEFT JOIN baseline USING (band)
)
SELECT days.*, sum((p - q) * ln(p / q)) AS stability_index
FROM days
JOIN shares USING (score_date)
GROUP BY ALL
