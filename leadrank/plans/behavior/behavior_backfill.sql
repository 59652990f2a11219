-- uses: leads_by_run_date, events_by_run_date
WITH counted AS (
    SELECT
        lead_id,
        score_date,
        count(*) FILTER (age <= 7) AS w7d_n_events,
        count(*) FILTER (age <= 7 AND event_type = 'CALL_ANSWERED') AS w7d_calls_answered,
        count(*) FILTER (age <= 7 AND event_type = 'CALL_MISSED') AS w7d_calls_missed,
        count(*) FILTER (age <= 7 AND event_type = 'QUOTE_VIEWED') AS w7d_quotes_viewed,
        count(*) FILTER (age <= 7 AND event_type = 'PROPOSAL_SENT') AS w7d_proposals_sent,
        count(*) FILTER (age <= 7 AND event_type = 'EMAIL_OPENED') AS w7d_email_opens,
        count(*) FILTER (age <= 7 AND event_type = 'EMAIL_CLICKED') AS w7d_email_clicks,
        count(DISTINCT channel) FILTER (age <= 7) AS w7d_channel_diversity,
        count(*) FILTER (age <= 30) AS w30d_n_events,
        count(*) FILTER (age <= 30 AND event_type = 'CALL_ANSWERED') AS w30d_calls_answered,
        count(*) FILTER (age <= 30 AND event_type = 'CALL_MISSED') AS w30d_calls_missed,
        count(*) FILTER (age <= 30 AND event_type = 'QUOTE_VIEWED') AS w30d_quotes_viewed,
        count(*) FILTER (age <= 30 AND event_type = 'PROPOSAL_SENT') AS w30d_proposals_sent,
        count(*) FILTER (age <= 30 AND event_type = 'EMAIL_OPENED') AS w30d_email_opens,
        count(*) FILTER (age <= 30 AND event_type = 'EMAIL_CLICKED') AS w30d_email_clicks,
        count(DISTINCT channel) FILTER (age <= 30) AS w30d_channel_diversity,
        count(*) FILTER (age <= 90) AS w90d_n_events,
        count(*) FILTER (age <= 90 AND event_type = 'CALL_ANSWERED') AS w90d_calls_answered,
        count(*) FILTER (age <= 90 AND event_type = 'CALL_MISSED') AS w90d_calls_missed,
        count(DISTINCT channel) FILTER (age <= 90) AS w90d_channel_diversity,
        min(age) FILTER (
            event_type IN ('CALL_ANSWERED', 'QUOTE_VIEWED', 'EMAIL_CLICKED', 'PORTAL_LOGIN')
        ) AS engagement_age
    FROM events_by_run_date
    GROUP BY lead_id, score_date
)
SELECT
    a.lead_id,
    a.score_date,
    c.* EXCLUDE (lead_id, score_date, engagement_age),
    coalesce(w90d_calls_answered / nullif(w90d_calls_answered + w90d_calls_missed, 0), 0)
        AS answer_rate_90d,
    engagement_age AS days_since_last_engagement,
    least(100, coalesce(
        2 * w30d_n_events + 5 * w30d_calls_answered + 8 * w30d_quotes_viewed
            + 4 * w30d_email_clicks + 3 * w7d_n_events,
        0
    ))::DOUBLE AS engagement_score
FROM leads_by_run_date a
LEFT JOIN counted c ON c.lead_id = a.lead_id AND c.score_date = a.score_date
WHERE a.active AND a.score_date BETWEEN DATE '2024-01-21' AND DATE '2024-01-30'
