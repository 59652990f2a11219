WITH weekdays AS (
    SELECT
        lead_id,
        isodow(event_date)::INT AS best_weekday,
        count(*) AS n_calls,
        count(*) FILTER (event_type = 'CALL_ANSWERED') AS n_answered
    FROM lead_events
    WHERE lead_id IS NOT NULL
        AND event_type IN ('CALL_ANSWERED', 'CALL_MISSED')
        AND event_date BETWEEN DATE '2023-11-01' AND DATE '2024-01-30'
    GROUP BY ALL
)
SELECT
    lead_id,
    best_weekday,
    n_calls,
    n_answered / n_calls AS answer_rate,
    sum(n_answered) OVER whole_week / sum(n_calls) OVER whole_week AS overall_answer_rate
FROM weekdays
WINDOW whole_week AS (PARTITION BY lead_id)
QUALIFY n_answered > 0 AND 1 = row_number() OVER (
    PARTITION BY lead_id ORDER BY n_answered / n_calls DESC, n_calls DESC, best_weekday
)
