-- uses: valid_predictions, leads_by_run_date
SELECT
    *,
    1 = row_number() OVER (
        PARTITION BY score_date, cpf_cnpj
        ORDER BY propensity_score DESC, lead_id, model_version NULLS LAST
    ) AS wins,
    count(DISTINCT lead_id) OVER (PARTITION BY score_date, cpf_cnpj) AS n_leads
FROM valid_predictions
JOIN leads_by_run_date USING (score_date, lead_id)
JOIN dim_customers USING (customer_id)
