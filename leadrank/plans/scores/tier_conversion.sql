-- uses: scored_leads, fitted_tiers
SELECT
    cut_offs,
    lead_tier,
    count(*) AS n_leads,
    count(*) FILTER (converted = 1) AS n_converted,
    avg(converted) AS conversion_rate,
    count(*) / (SELECT count(*) FROM scored_leads) AS leads_share,
    sum(converted) / (SELECT nullif(sum(converted), 0) FROM scored_leads) AS capture_share
FROM (
    SELECT 'FIXED' AS cut_offs, lead_tier, converted FROM scored_leads
    UNION ALL
    SELECT 'FITTED', f.lead_tier, converted FROM scored_leads JOIN fitted_tiers f USING (lead_id)
)
GROUP BY cut_offs, lead_tier
