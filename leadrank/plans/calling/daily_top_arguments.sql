-- Each lead's three best arguments of every day.
SELECT
    argument_date AS score_date,
    lead_id,
    list(argument_code ORDER BY relevance DESC NULLS LAST, argument_code)[:3] AS top_arguments,
    max(relevance) AS max_argument_relevance
FROM (SELECT *, if(isnan(relevance_score), NULL, relevance_score) AS relevance FROM lead_arguments)
WHERE lead_id IS NOT NULL AND argument_code IS NOT NULL
GROUP BY argument_date, lead_id
