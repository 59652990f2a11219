SELECT
    lead_id,
    bool_or(product_code = 'AUTO')::DOUBLE AS has_product_AUTO,
    bool_or(product_code = 'BUSINESS')::DOUBLE AS has_product_BUSINESS,
    bool_or(product_code = 'HEALTH')::DOUBLE AS has_product_HEALTH,
    bool_or(product_code = 'HOME')::DOUBLE AS has_product_HOME,
    bool_or(product_code = 'LIFE')::DOUBLE AS has_product_LIFE,
    bool_or(product_code = 'TRAVEL')::DOUBLE AS has_product_TRAVEL,
    count(DISTINCT product_code)::DOUBLE AS n_active_products
FROM lead_products
WHERE is_active = 1 AND lead_id IS NOT NULL AND product_code IS NOT NULL
GROUP BY lead_id
