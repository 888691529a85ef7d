-- The scores of a line with weekday effects on 30 held-out days of peak bandwidth.
WITH hourly AS (
    SELECT source, application, epoch_ms(time_stamp) AS ds, sum(byte_count)::BIGINT AS bytes
    FROM datapoint
    WHERE app_rsp_time <> 0
    GROUP BY ALL
    HAVING sum(byte_count) <> 0
), points AS (
    SELECT *, peak / 28800 AS y, day - min(day) OVER series AS t, isodow(day) AS w,
           count(*) OVER series AS series_length,
           row_number() OVER (PARTITION BY source, application ORDER BY day DESC) AS age
    FROM (SELECT source, application, ds::DATE AS day, max(bytes) AS peak FROM hourly GROUP BY ALL)
    WINDOW series AS (PARTITION BY source, application)
    QUALIFY series_length > 60
), train AS (
    SELECT *, max(t) OVER series AS last_t, 2 * quantile_cont(peak, 0.75) OVER series AS threshold
    FROM points
    WHERE age > 30
    WINDOW series AS (PARTITION BY source, application)
    QUALIFY max(peak) OVER series - median(peak) OVER series < threshold OR peak < threshold
), lines AS (
    SELECT source, application, last_t, count(*) AS n_fit,
           regr_intercept(y, t) AS a, regr_slope(y, t) AS b
    FROM train
    GROUP BY ALL
), by_weekday AS (
    SELECT source, application, w, avg(y - a - b * t) AS effect
    FROM train JOIN lines USING (source, application)
    GROUP BY ALL
), errors AS (
    SELECT source, application, series_length, n_fit, y,
           y - a - b * t - coalesce(effect, 0) AS miss
    FROM points
    JOIN lines USING (source, application)
    LEFT JOIN by_weekday USING (source, application, w)
    WHERE age <= 30 AND t - last_t <= 30 AND n_fit >= 2
)
SELECT source, application, series_length, n_fit, count(*) AS n_scored,
       sqrt(avg(miss * miss)) AS test_rmse, avg(100 * abs(miss / y)) AS test_mape,
       median(abs(miss / y)) AS median_error_rate
FROM errors
GROUP BY ALL
