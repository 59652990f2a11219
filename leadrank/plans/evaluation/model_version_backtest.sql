-- uses: quality_by_group
SELECT
    day AS score_date,
    name AS model_version,
    n_leads,
    auroc,
    aucpr,
    base_rate,
    lift_top10,
    converter_scores[(p * 50 + 99) // 100] AS t50,
    converter_scores[(p * 90 + 99) // 100] AS t90,
    converter_scores[(p * 95 + 99) // 100] AS t95
FROM quality_by_group
WHERE family = 'version'
