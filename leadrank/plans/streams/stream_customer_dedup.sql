-- uses: dedup_candidates
SELECT score_date, cpf_cnpj, lead_id, broker_id, propensity_score, lead_tier, model_version
FROM dedup_candidates
WHERE wins
