-- uses: scored_leads
SELECT
    *,
    sum(n_leads * abs(mean_score - conversion_rate)) OVER () / sum(n_leads) OVER ()
        AS calibration_error
FROM (
    SELECT
        least(floor(10 * score), 9)::INT AS score_band,
        count(*) AS n_leads,
        count(*) FILTER (converted = 1) AS n_converted,
        avg(score) AS mean_score,
        avg(converted) AS conversion_rate,
        avg(pow(score - converted, 2)) AS brier_score
    FROM scored_leads
    GROUP BY score_band
)
