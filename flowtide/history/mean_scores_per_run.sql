-- The mean scores of each run.
SELECT report, run_date, attempt, count(*) AS n_rows, avg(test_rmse) AS test_rmse,
       avg(test_mape) AS test_mape, avg(test_mape_98) AS test_mape_98
FROM score_history
GROUP BY report, run_date, attempt
