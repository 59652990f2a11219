SELECT DISTINCT
    lead_id,
    (coalesce(list_position(['E', 'D', 'C', 'B', 'A'], customer_income_band), 0) - 1)::DOUBLE
        AS income_band,
    CASE WHEN customer_age BETWEEN 1 AND 120
        THEN len([edge FOR edge IN [25, 35, 45, 60] IF customer_age > edge])
    END::DOUBLE AS age_group,
    (broker_segment IS NOT DISTINCT FROM 'CORPORATE')::DOUBLE AS seg_CORPORATE,
    (broker_segment IS NOT DISTINCT FROM 'INDIVIDUAL')::DOUBLE AS seg_INDIVIDUAL,
    (broker_segment IS NOT DISTINCT FROM 'SME')::DOUBLE AS seg_SME,
    (lead_source IS NOT DISTINCT FROM 'BROKER_REFERRAL')::DOUBLE AS src_BROKER_REFERRAL,
    (lead_source IS NOT DISTINCT FROM 'COLD_OUTBOUND')::DOUBLE AS src_COLD_OUTBOUND,
    (lead_source IS NOT DISTINCT FROM 'CROSS_SELL')::DOUBLE AS src_CROSS_SELL,
    (lead_source IS NOT DISTINCT FROM 'DIGITAL_CAMPAIGN')::DOUBLE AS src_DIGITAL_CAMPAIGN,
    (lead_source IS NOT DISTINCT FROM 'RETENTION')::DOUBLE AS src_RETENTION
FROM lead_crm
