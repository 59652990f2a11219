-- uses: feature_matrix
SELECT
    feature,
    CASE converted WHEN 1 THEN 'converter' WHEN 0 THEN 'non_converter' ELSE 'unlabelled' END
        AS cohort,
    count(*) AS n_leads,
    count(*) FILTER (value = -1) AS n_filled,
    min(value) FILTER (value <> -1) AS min_value,
    max(value) FILTER (value <> -1) AS max_value,
    avg(value) FILTER (value <> -1) AS mean_value,
    stddev_pop(value) FILTER (value <> -1) AS stddev_value
FROM feature_matrix
UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (lead_id, converted))))
GROUP BY ALL
