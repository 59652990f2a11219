WITH aged AS (
    SELECT
        *,
        DATE '2024-01-30' - event_date AS age,
        event_type IN ('CALL_ANSWERED', 'QUOTE_VIEWED', 'EMAIL_CLICKED', 'PORTAL_LOGIN') AS engaged
    FROM lead_events
    WHERE lead_id IS NOT NULL
)
SELECT
    lead_id,
    count(*) FILTER (age <= 7) AS w7d_n_events,
    count(*) FILTER (age <= 7 AND event_type = 'CALL_ANSWERED') AS w7d_n_calls_answered,
    count(*) FILTER (age <= 7 AND event_type = 'CALL_MISSED') AS w7d_n_calls_missed,
    count(*) FILTER (age <= 7 AND event_type = 'QUOTE_VIEWED') AS w7d_n_quotes_viewed,
    count(*) FILTER (age <= 7 AND event_type = 'PROPOSAL_SENT') AS w7d_n_proposals,
    count(*) FILTER (age <= 7 AND event_type = 'EMAIL_OPENED') AS w7d_n_email_open,
    count(*) FILTER (age <= 7 AND event_type = 'EMAIL_CLICKED') AS w7d_n_email_click,
    count(*) FILTER (age <= 7 AND event_type = 'PORTAL_LOGIN') AS w7d_n_portal_login,
    count(DISTINCT channel) FILTER (age <= 7) AS w7d_channel_diversity,
    count(*) FILTER (age <= 30) AS w30d_n_events,
    count(*) FILTER (age <= 30 AND event_type = 'CALL_ANSWERED') AS w30d_n_calls_answered,
    count(*) FILTER (age <= 30 AND event_type = 'CALL_MISSED') AS w30d_n_calls_missed,
    count(*) FILTER (age <= 30 AND event_type = 'QUOTE_VIEWED') AS w30d_n_quotes_viewed,
    count(*) FILTER (age <= 30 AND event_type = 'PROPOSAL_SENT') AS w30d_n_proposals,
    count(*) FILTER (age <= 30 AND event_type = 'EMAIL_OPENED') AS w30d_n_email_open,
    count(*) FILTER (age <= 30 AND event_type = 'EMAIL_CLICKED') AS w30d_n_email_click,
    count(*) FILTER (age <= 30 AND event_type = 'PORTAL_LOGIN') AS w30d_n_portal_login,
    count(DISTINCT channel) FILTER (age <= 30) AS w30d_channel_diversity,
    count(*) FILTER (age <= 90) AS w90d_n_events,
    count(*) FILTER (age <= 90 AND event_type = 'CALL_ANSWERED') AS w90d_n_calls_answered,
    count(*) FILTER (age <= 90 AND event_type = 'CALL_MISSED') AS w90d_n_calls_missed,
    count(*) FILTER (age <= 90 AND event_type = 'QUOTE_VIEWED') AS w90d_n_quotes_viewed,
    count(*) FILTER (age <= 90 AND event_type = 'PROPOSAL_SENT') AS w90d_n_proposals,
    count(*) FILTER (age <= 90 AND event_type = 'EMAIL_OPENED') AS w90d_n_email_open,
    count(*) FILTER (age <= 90 AND event_type = 'EMAIL_CLICKED') AS w90d_n_email_click,
    count(*) FILTER (age <= 90 AND event_type = 'PORTAL_LOGIN') AS w90d_n_portal_login,
    count(DISTINCT channel) FILTER (age <= 90) AS w90d_channel_diversity,
    coalesce(
        avg((event_type = 'CALL_ANSWERED')::INT)
            FILTER (event_type IN ('CALL_ANSWERED', 'CALL_MISSED')),
        0
    ) AS answer_rate_all_time,
    CASE WHEN bool_or(engaged) THEN min(age) FILTER (engaged) ELSE 999 END
        AS days_since_last_engagement
FROM aged
GROUP BY lead_id
