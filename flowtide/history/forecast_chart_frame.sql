-- Ten dates of bandwidth followed by the newest stored forecast.
WITH forecast AS (
    SELECT DISTINCT source, application, run_date, epoch_ms(epoch_ms(ds)) AS ds, yhat
    FROM forecast_history
    WHERE report = 'p10'
    QUALIFY rank() OVER (ORDER BY run_date DESC, attempt DESC) = 1
), actual AS (
    SELECT source, application, epoch_ms(time_stamp) AS ds, sum(byte_count) / 28800 AS bandwidth
    FROM datapoint SEMI JOIN forecast USING (source, application)
    WHERE app_rsp_time <> 0 AND epoch_ms(time_stamp) < (SELECT max(run_date) FROM forecast)
    GROUP BY ALL
    HAVING sum(byte_count) <> 0
)
SELECT source, application, 'history' AS role, ds, bandwidth
FROM actual
QUALIFY dense_rank() OVER (PARTITION BY source, application ORDER BY ds::DATE DESC) <= 10
UNION ALL
SELECT source, application, 'forecast', ds, yhat FROM forecast
