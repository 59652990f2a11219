-- uses: rfm_features
SELECT
    round(rfm_composite * 3)::INT AS rfm_points,
    count(*) AS n_leads,
    count(*) FILTER (converted IN (0, 1)) AS n_labelled,
    count(*) FILTER (converted = 1) AS n_converted,
    n_converted / nullif(n_labelled, 0) AS conversion_rate,
    conversion_rate / nullif((SELECT avg(converted) FROM leads WHERE converted IN (0, 1)), 0)
        AS lift
FROM rfm_features
JOIN leads USING (lead_id)
GROUP BY rfm_points
