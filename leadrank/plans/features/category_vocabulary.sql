-- uses: lead_categories
SELECT
    prefix,
    category,
    prefix || category AS feature_name,
    row_number() OVER (PARTITION BY prefix ORDER BY category) - 1 AS column_index,
    count(*) AS n_leads
FROM lead_categories
JOIN leads USING (lead_id)
WHERE converted IN (0, 1)
GROUP BY prefix, category
