WITH sizes (table_name, n_distinct) AS (
    SELECT 'leads', count(*) FROM (SELECT DISTINCT * FROM leads)
    UNION ALL
    SELECT 'lead_events', count(*) FROM (SELECT DISTINCT * FROM lead_events)
    UNION ALL
    SELECT 'lead_products', count(*) FROM (SELECT DISTINCT * FROM lead_products)
    UNION ALL
    SELECT 'lead_crm', count(*) FROM (SELECT DISTINCT * FROM lead_crm)
    UNION ALL
    SELECT 'dim_leads', count(*) FROM (SELECT DISTINCT * FROM dim_leads)
    UNION ALL
    SELECT 'lead_arguments', count(*) FROM (SELECT DISTINCT * FROM lead_arguments)
),
ids (table_name, lead_id, n) AS (
    SELECT 'leads', lead_id, count(*) FROM leads GROUP BY lead_id
    UNION ALL
    SELECT 'lead_events', lead_id, count(*) FROM lead_events GROUP BY lead_id
    UNION ALL
    SELECT 'lead_products', lead_id, count(*) FROM lead_products GROUP BY lead_id
    UNION ALL
    SELECT 'lead_crm', lead_id, count(*) FROM lead_crm GROUP BY lead_id
    UNION ALL
    SELECT 'dim_leads', lead_id, count(*) FROM dim_leads GROUP BY lead_id
    UNION ALL
    SELECT 'lead_arguments', lead_id, count(*) FROM lead_arguments GROUP BY lead_id
)
SELECT
    table_name,
    coalesce(sum(n), 0)::BIGINT AS n_rows,
    n_rows - n_distinct AS n_repeated_rows,
    coalesce(sum(n) FILTER (ids.lead_id IS NULL), 0)::BIGINT AS n_null_ids,
    count(ids.lead_id) AS n_leads,
    coalesce(sum(n) FILTER (ids.lead_id IS NOT NULL AND leads.lead_id IS NULL), 0)::BIGINT
        AS n_unknown_rows,
    coalesce(max(n) FILTER (ids.lead_id IS NOT NULL), 0) AS max_rows_per_lead
FROM sizes
LEFT JOIN ids USING (table_name)
LEFT JOIN leads ON leads.lead_id = ids.lead_id
GROUP BY table_name, n_distinct
