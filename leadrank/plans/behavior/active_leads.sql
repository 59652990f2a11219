-- uses: leads_by_run_date
SELECT lead_id, score_date FROM leads_by_run_date WHERE active AND score_date = DATE '2024-01-30'
