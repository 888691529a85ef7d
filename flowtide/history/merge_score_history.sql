-- The last attempt of each report and run date.
SELECT DISTINCT * FROM score_history
QUALIFY attempt = max(attempt) OVER (PARTITION BY report, run_date)
