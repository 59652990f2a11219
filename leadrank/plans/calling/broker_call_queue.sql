-- uses: call_list
SELECT
    broker_id,
    row_number() OVER (PARTITION BY broker_id ORDER BY propensity_score DESC, lead_id)
        AS queue_position,
    lead_id,
    propensity_score,
    lead_tier,
    greatest(count(*) OVER (PARTITION BY broker_id) - 25, 0) AS n_waiting
FROM call_list
WHERE broker_id IS NOT NULL
QUALIFY queue_position <= 25
