-- uses: scored_leads
SELECT
    lead_id,
    score,
    converted,
    row_number() OVER best_first AS list_position,
    (sum(converted) OVER best_first)::BIGINT AS cum_converters,
    cum_converters / nullif(sum(converted) OVER (), 0) AS capture_share,
    list_position / count(*) OVER () AS leads_share
FROM scored_leads
WINDOW best_first AS (ORDER BY score DESC, lead_id)
