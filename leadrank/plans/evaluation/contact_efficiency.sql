-- uses: scored_leads
WITH queued AS (
    SELECT
        'SCORE' AS call_order,
        converted,
        row_number() OVER (ORDER BY score DESC, lead_id) AS turn
    FROM scored_leads
    UNION ALL
    SELECT 'QUEUE', converted, row_number() OVER (ORDER BY last_contact_date NULLS FIRST, lead_id)
    FROM scored_leads
)
SELECT
    call_order,
    capacity_pct,
    count(*) AS n_called,
    count(*) FILTER (converted = 1) AS n_converted,
    sum(converted) / (SELECT nullif(sum(converted), 0) FROM scored_leads) AS capture_share,
    avg(converted) / (SELECT nullif(avg(converted), 0) FROM scored_leads) AS lift_over_random
FROM (SELECT *, unnest([5, 10, 20, 30, 50]) AS capacity_pct FROM queued)
WHERE turn <= ceil(capacity_pct * (SELECT count(*) FROM scored_leads) / 100)
GROUP BY call_order, capacity_pct
