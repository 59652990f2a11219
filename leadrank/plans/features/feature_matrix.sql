-- uses: rfm_features, behavior_history, product_features, crm_features
SELECT
    lead_id,
    coalesce(COLUMNS('^((recency|frequency|monetary|rfm|w\d+d|answer|days)_.*)'), -1)::DOUBLE
        AS "\1",
    coalesce(COLUMNS('^(has_product_.*)'), 0)::DOUBLE AS "\1",
    coalesce(COLUMNS('^((n_active|income|age|seg|src)_.*)'), -1)::DOUBLE AS "\1",
    converted
FROM leads
JOIN rfm_features USING (lead_id)
LEFT JOIN behavior_history USING (lead_id)
LEFT JOIN product_features USING (lead_id)
LEFT JOIN crm_features USING (lead_id)
