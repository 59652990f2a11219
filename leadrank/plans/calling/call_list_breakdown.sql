-- uses: call_list
SELECT
    lpad(bin(15 - grouping(uf, customer_segment, product_target, lead_tier)), 4, '0') AS grouped_by,
    uf,
    customer_segment,
    product_target,
    lead_tier,
    count(*) AS n_leads,
    count(DISTINCT broker_id) AS n_brokers,
    avg(propensity_score) AS mean_score
FROM call_list
GROUP BY CUBE (uf, customer_segment, product_target, lead_tier)
HAVING count(*) > 0
