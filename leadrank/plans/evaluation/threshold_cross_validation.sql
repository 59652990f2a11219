-- uses: scored_leads
WITH dealt AS (
    SELECT *, ((row_number() OVER (PARTITION BY converted ORDER BY lead_id) - 1) % 5)::INT AS fold
    FROM scored_leads
),
cuts AS (
    SELECT
        own.fold,
        capture_pct,
        list(other.score ORDER BY other.score DESC)[(count(other.score) * capture_pct + 99) // 100]
            AS threshold
    FROM (SELECT DISTINCT fold, unnest([50, 90, 95]) AS capture_pct FROM dealt) own
    LEFT JOIN dealt other ON other.fold <> own.fold AND other.converted = 1
    GROUP BY own.fold, capture_pct
)
SELECT
    fold,
    capture_pct,
    threshold,
    count(*) AS n_leads,
    count(*) FILTER (converted = 1) AS n_converters,
    avg((score >= threshold)::INT) FILTER (converted = 1) AS capture_share,
    avg((score >= threshold)::INT) AS leads_share
FROM dealt
JOIN cuts USING (fold)
GROUP BY fold, capture_pct, threshold
