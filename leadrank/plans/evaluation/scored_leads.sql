-- uses: daily_scores
SELECT lead_id, score, converted, lead_tier, last_contact_date
FROM daily_scores
JOIN leads USING (lead_id)
WHERE converted IN (0, 1) AND score_date = DATE '2024-01-30'
