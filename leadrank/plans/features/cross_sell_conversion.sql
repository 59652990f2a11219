-- uses: leads_by_run_date, lead_categories
WITH offers AS (
    SELECT
        lead_id,
        product_target,
        converted,
        avg(converted) OVER (PARTITION BY product_target) AS offer_rate
    FROM leads
    JOIN leads_by_run_date USING (lead_id)
    WHERE converted IN (0, 1) AND product_target IS NOT NULL AND score_date = DATE '2024-01-30'
)
SELECT
    category AS held_product,
    product_target,
    count(*) AS n_leads,
    count(*) FILTER (converted = 1) AS n_converted,
    avg(converted) AS conversion_rate,
    avg(converted) / nullif(any_value(offer_rate), 0) AS lift
FROM offers
JOIN lead_categories USING (lead_id)
WHERE prefix = 'has_product_'
GROUP BY category, product_target
