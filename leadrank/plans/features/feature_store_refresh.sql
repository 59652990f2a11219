-- uses: rfm_features, behavior_backfill, product_features, crm_features
WITH dated_leads AS (
    SELECT *, unnest([DATE '2024-01-29', DATE '2024-01-30']) AS score_date FROM leads
),
rfm AS (
    SELECT
        score_date,
        lead_id,
        CASE WHEN last_contact_date IS NOT NULL
            THEN least(730, greatest(0, score_date - last_contact_date)) END AS days,
        CASE WHEN days > 0 AND frequency_contacts IS NOT NULL THEN (
            len([edge FOR edge IN [7, 30, 90, 180, 730] IF days <= edge])
            + 1 + len([edge FOR edge IN [1, 3, 7, 15] IF frequency_contacts > edge])
            + monetary_tier
        ) / 3 END AS composite
    FROM dated_leads
    JOIN rfm_features USING (lead_id)
),
attributes AS (
    SELECT
        unnest([DATE '2024-01-29', DATE '2024-01-30']) AS score_date,
        lead_id,
        n_active_products,
        income_band
    FROM product_features
    FULL JOIN crm_features USING (lead_id)
)
SELECT
    score_date,
    lead_id,
    days AS recency_days,
    composite AS rfm_composite,
    w30d_n_events,
    engagement_score,
    n_active_products,
    income_band
FROM rfm
FULL JOIN (FROM behavior_backfill WHERE score_date >= DATE '2024-01-29') USING (score_date, lead_id)
FULL JOIN attributes USING (score_date, lead_id)
