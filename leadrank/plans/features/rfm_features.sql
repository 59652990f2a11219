WITH measured AS (
    SELECT
        lead_id,
        CASE WHEN last_contact_date IS NOT NULL
            THEN least(730, greatest(0, DATE '2024-01-30' - last_contact_date)) END AS recency_days,
        CASE WHEN n_contacts_total IS NOT NULL
            THEN least(50, greatest(0, n_contacts_total)) END AS frequency_contacts,
        CASE WHEN NOT isnan(total_premium_brl)
            THEN ln(1 + greatest(0, total_premium_brl)) END AS monetary_premium,
        CASE WHEN isfinite(total_premium_brl) AND total_premium_brl >= 0
            THEN len([edge FOR edge IN [500, 2000, 5000, 15000] IF total_premium_brl >= edge])
        END::DOUBLE AS monetary_tier
    FROM leads
)
SELECT
    *,
    CASE WHEN recency_days > 0 AND frequency_contacts IS NOT NULL THEN (
        len([edge FOR edge IN [7, 30, 90, 180, 730] IF recency_days <= edge])
        + 1 + len([edge FOR edge IN [1, 3, 7, 15] IF frequency_contacts > edge])
        + monetary_tier
    ) / 3 END AS rfm_composite
FROM measured
