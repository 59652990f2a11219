-- uses: daily_call_lists
SELECT * FROM daily_call_lists WHERE score_date = DATE '2024-01-30'
