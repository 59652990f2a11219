-- uses: daily_top_arguments
SELECT * EXCLUDE (score_date) FROM daily_top_arguments WHERE score_date = DATE '2024-01-30'
