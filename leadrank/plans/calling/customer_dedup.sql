-- uses: dedup_candidates
SELECT lead_id, cpf_cnpj, customer_id, propensity_score, lead_tier, model_version, n_leads
FROM dedup_candidates
WHERE wins AND score_date = DATE '2024-01-30'
