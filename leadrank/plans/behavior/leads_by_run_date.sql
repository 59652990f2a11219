-- Each snapshot row once, dated by the run that reads it.
SELECT DISTINCT
    * EXCLUDE (partition_date),
    partition_date + 1 AS score_date,
    coalesce(status NOT IN ('DISQUALIFIED', 'CONVERTED', 'OPTED_OUT'), false) AS active
FROM dim_leads
