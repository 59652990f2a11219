-- uses: leads_by_run_date
SELECT lead_id, broker_id, product_target, assigned_to, customer_name, uf, customer_segment
FROM leads_by_run_date
JOIN dim_customers USING (customer_id)
WHERE score_date = DATE '2024-01-30'
