-- The scores of every stored forecast against the flows observed later.
WITH actual AS (
    SELECT 'p3' AS report, source, application, time_stamp, count(DISTINCT target_address) AS y
    FROM datapoint
    GROUP BY ALL
    UNION ALL
    SELECT 'p10', source, application, time_stamp, sum(byte_count) / 28800
    FROM datapoint
    WHERE app_rsp_time <> 0
    GROUP BY ALL
), errors AS (
    SELECT report, run_date, attempt, source, application, y - yhat AS miss,
           100 * abs(y - yhat) / abs(y) AS ape
    FROM (SELECT DISTINCT *, epoch_ms(ds) AS time_stamp FROM forecast_history)
    JOIN actual USING (report, source, application, time_stamp)
    WHERE yhat IS NOT NULL AND y <> 0
), with_cut AS (
    SELECT *, quantile_cont(ape, 0.98) OVER (
        PARTITION BY report, run_date, attempt, source, application) AS cut
    FROM errors
)
SELECT report, run_date, attempt, source, application, count(*) AS n_scored,
       sqrt(avg(miss * miss)) AS test_rmse, avg(ape) AS test_mape, stddev_pop(ape) AS std_mape,
       min(ape) / 100 AS min_error_rate, median(ape) / 100 AS median_error_rate,
       max(ape) / 100 AS max_error_rate, avg(ape) FILTER (ape < cut) AS test_mape_98
FROM with_cut
GROUP BY ALL
