-- uses: call_list
SELECT
    row_number() OVER (ORDER BY propensity_score DESC, lead_id) AS export_position,
    lead_id,
    customer_name,
    broker_id,
    propensity_score,
    lead_tier,
    coalesce(array_to_string(top_arguments, '|'), '') AS argument_codes,
    broker_priority_rank,
    suggested_call_window
FROM call_list
