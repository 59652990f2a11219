-- uses: scored_leads, valid_predictions
-- Ranking quality of the whole day, of each CRM segment and of each day's model versions.
WITH members (family, name, day, score, converted) AS (
    SELECT 'all', NULL::VARCHAR, NULL::DATE, score, converted FROM scored_leads
    UNION ALL
    SELECT
        unnest(['broker_segment', 'lead_source', 'uf', 'campaign_id']),
        unnest([broker_segment, lead_source, uf, campaign_id]),
        NULL,
        score,
        converted
    FROM scored_leads
    LEFT JOIN (SELECT DISTINCT * FROM lead_crm) USING (lead_id)
    UNION ALL
    SELECT 'version', model_version, score_date, max(propensity_score), converted
    FROM valid_predictions
    JOIN leads USING (lead_id)
    WHERE converted IN (0, 1)
    GROUP BY model_version, score_date, lead_id, converted
),
ranked AS (
    SELECT
        *,
        (rank() OVER upwards + count(*) OVER upwards) / 2 AS midrank,
        avg(converted) OVER (PARTITION BY family, name, day ORDER BY score DESC) AS precision_here,
        -- The first position at or after 0.9 * (n - 1) holds the lowest score in the top tenth.
        (count(*) OVER upwards - 1) * 10 >= 9 * (count(*) OVER (PARTITION BY family, name, day) - 1)
            AS in_top
    FROM members
    WINDOW upwards AS (PARTITION BY family, name, day ORDER BY score)
)
SELECT
    family,
    name,
    day,
    count(*) AS n_leads,
    count(*) FILTER (converted = 1) AS p,
    avg(score) AS mean_score,
    (sum(midrank * converted) - p * (p + 1) / 2) / nullif(p * (n_leads - p), 0) AS auroc,
    avg(precision_here) FILTER (converted = 1) AS aucpr,
    avg(converted) AS base_rate,
    coalesce(avg(converted) FILTER (in_top) / nullif(base_rate, 0), 0) AS lift_top10,
    list(score ORDER BY score DESC) FILTER (converted = 1) AS converter_scores
FROM ranked
GROUP BY family, name, day
