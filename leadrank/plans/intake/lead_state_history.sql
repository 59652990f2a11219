WITH marked AS (
    SELECT
        *,
        lag(partition_date) OVER by_day IS DISTINCT FROM partition_date - 1
            OR lag(status) OVER by_day IS DISTINCT FROM status
            OR lag(broker_id) OVER by_day IS DISTINCT FROM broker_id
            OR lag(assigned_to) OVER by_day IS DISTINCT FROM assigned_to AS starts_period
    FROM (SELECT DISTINCT * FROM dim_leads)
    WINDOW by_day AS (PARTITION BY lead_id ORDER BY partition_date)
),
numbered AS (
    SELECT *, sum(starts_period::INT) OVER (PARTITION BY lead_id ORDER BY partition_date) AS period
    FROM marked
)
SELECT
    lead_id,
    min(partition_date) AS valid_from,
    max(partition_date) AS valid_to,
    status,
    broker_id,
    assigned_to,
    max(partition_date) = (SELECT max(partition_date) FROM dim_leads) AS is_current
FROM numbered
GROUP BY lead_id, period, status, broker_id, assigned_to
