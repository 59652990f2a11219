-- uses: lead_categories, category_vocabulary
SELECT
    lead_id,
    coalesce(list(feature_name ORDER BY feature_name) FILTER (feature_name IS NOT NULL), [])
        AS flags,
    count(category) - count(feature_name) AS n_unseen,
    (SELECT count(*) FROM category_vocabulary) AS n_flag_columns
FROM leads
LEFT JOIN lead_categories USING (lead_id)
LEFT JOIN category_vocabulary USING (prefix, category)
WHERE converted IS NULL
GROUP BY lead_id
