-- The newest run of each report.
SELECT DISTINCT report, source, application, epoch_ms(epoch_ms(ds)) AS ds, run_date, attempt, yhat
FROM forecast_history
QUALIFY rank() OVER (PARTITION BY report ORDER BY run_date DESC, attempt DESC) = 1
