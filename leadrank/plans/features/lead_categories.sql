-- Each lead's distinct products, segment and source.
FROM (
    SELECT lead_id, 'has_product_' AS prefix, product_code AS category
    FROM lead_products
    WHERE is_active = 1
    UNION SELECT lead_id, 'seg_', broker_segment FROM lead_crm
    UNION SELECT lead_id, 'src_', lead_source FROM lead_crm
)
WHERE category IS NOT NULL
