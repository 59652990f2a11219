-- uses: dedup_candidates
WITH calls AS (
    SELECT DISTINCT call_id, lead_id, called_at, called_at::DATE AS score_date
    FROM lead_calls
    WHERE called_at IS NOT NULL AND outcome IN ('CALL_ANSWERED', 'CALL_MISSED')
),
owned AS (
    SELECT calls.*, broker_id, customer_id
    FROM calls JOIN dim_leads ON calls.lead_id = dim_leads.lead_id AND partition_date < score_date
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY partition_date DESC) = 1
),
described AS (
    SELECT call_id, cpf_cnpj, lead_id, broker_id, wins IS NOT NULL AS listed, called_at
    FROM owned
    JOIN dim_customers USING (customer_id)
    LEFT JOIN (
        SELECT score_date, lead_id, wins FROM dedup_candidates WHERE wins AND lead_tier <> 'COLD'
    ) USING (score_date, lead_id)
    WHERE broker_id IS NOT NULL AND regexp_matches(cpf_cnpj, '[1-9]')
),
paired AS (
    SELECT
        * EXCLUDE (called_at),
        lag(call_id) OVER earlier AS previous_call_id,
        lag(lead_id) OVER earlier AS previous_lead_id,
        lag(broker_id) OVER earlier AS previous_broker_id,
        lag(listed) OVER earlier AS previous_listed,
        epoch_us(called_at) - epoch_us(lag(called_at) OVER earlier) AS gap
    FROM described
    WINDOW earlier AS (PARTITION BY cpf_cnpj ORDER BY called_at, call_id)
)
SELECT * EXCLUDE (gap), gap // 60000000 AS gap_minutes
FROM paired
WHERE broker_id <> previous_broker_id AND gap <= 168 * 3600000000
