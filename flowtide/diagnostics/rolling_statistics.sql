-- The mean and deviation of the last 12 response times of each series.
WITH points AS (
    SELECT source, application, epoch_ms(time_stamp) AS ds, avg(app_rsp_time) AS y
    FROM datapoint
    WHERE app_rsp_time <> 0
    GROUP BY ALL
)
SELECT *,
       CASE WHEN count(*) OVER recent = 12 THEN avg(y) OVER recent END AS rolling_mean,
       CASE WHEN count(*) OVER recent = 12 THEN stddev_samp(y) OVER recent END AS rolling_std
FROM points
WINDOW recent AS (PARTITION BY source, application ORDER BY ds ROWS 11 PRECEDING)
