-- Each series' MAPE per run date, beside that of its previous run date.
WITH last_attempts AS (
    SELECT * FROM score_history
    QUALIFY attempt = max(attempt) OVER (
        PARTITION BY report, source, application, target_address, location, run_date)
), daily AS (
    SELECT report, source, application, target_address, location, run_date,
           max(test_mape) AS test_mape
    FROM last_attempts
    GROUP BY ALL
)
SELECT *, lag(run_date) OVER series AS previous_run_date,
       lag(test_mape) OVER series AS previous_mape,
       test_mape / nullif(lag(test_mape) OVER series, 0) AS mape_ratio
FROM daily
WINDOW series AS (
    PARTITION BY report, source, application, target_address, location ORDER BY run_date)
