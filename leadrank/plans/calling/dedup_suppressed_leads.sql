-- uses: dedup_candidates
SELECT
    loser.lead_id,
    max(loser.propensity_score) AS propensity_score,
    loser.broker_id,
    winner.lead_id AS winner_lead_id,
    winner.propensity_score AS winner_score,
    winner.broker_id AS winner_broker_id,
    loser.broker_id IS DISTINCT FROM winner.broker_id AS other_broker,
    winner.cpf_cnpj IS NULL OR NOT regexp_matches(winner.cpf_cnpj, '[1-9]') AS tax_id_missing
FROM dedup_candidates loser
JOIN dedup_candidates winner
    ON winner.wins
    AND winner.score_date = loser.score_date
    AND winner.cpf_cnpj IS NOT DISTINCT FROM loser.cpf_cnpj
WHERE loser.score_date = DATE '2024-01-30'
    AND loser.lead_id <> winner.lead_id
    AND loser.propensity_score >= 0.18
GROUP BY ALL
