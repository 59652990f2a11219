-- uses: quality_by_group
SELECT
    max(auroc) AS auroc,
    max(aucpr) AS aucpr,
    max(base_rate) AS base_rate,
    coalesce(max(lift_top10), 0) AS lift_top10
FROM quality_by_group
WHERE family = 'all'
