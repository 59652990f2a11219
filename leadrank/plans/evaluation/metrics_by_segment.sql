-- uses: quality_by_group
SELECT
    family AS attribute_name,
    name AS attribute_value,
    n_leads,
    mean_score,
    auroc,
    aucpr,
    base_rate,
    lift_top10
FROM quality_by_group
WHERE family NOT IN ('all', 'version')
