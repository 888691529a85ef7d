-- 24 hours of bandwidth from a line, an hour effect and a weekday effect.
WITH hourly AS (
    SELECT source, application, epoch_ms(time_stamp) AS ds, sum(byte_count)::BIGINT AS bytes
    FROM datapoint
    WHERE app_rsp_time <> 0
    GROUP BY ALL
    HAVING sum(byte_count) <> 0
), points AS (
    SELECT *, bytes / 28800 AS y, max(ds) OVER series AS last_ds,
           date_diff('hour', max(ds) OVER series, ds) AS t
    FROM hourly
    WINDOW series AS (PARTITION BY source, application)
    QUALIFY count(*) OVER series > 1400
), lines AS (
    SELECT source, application, last_ds, regr_intercept(y, t) AS a, regr_slope(y, t) AS b
    FROM points
    GROUP BY ALL
), residuals AS (
    SELECT source, application, hour(ds) AS h, isodow(ds) AS w, y - a - b * t AS r
    FROM points JOIN lines USING (source, application)
), by_hour AS (
    SELECT source, application, h, avg(r) AS hour_effect FROM residuals GROUP BY ALL
), by_weekday AS (
    SELECT source, application, w, avg(r - hour_effect) AS weekday_effect
    FROM residuals JOIN by_hour USING (source, application, h)
    GROUP BY ALL
), future AS (
    SELECT source, application, last_ds + to_hours(t) AS ds, a + b * t AS trend,
           hour(ds) AS h, isodow(ds) AS w
    FROM (SELECT *, unnest(range(1, 25)) AS t FROM lines)
)
SELECT source, application, ds, trend,
       trend + coalesce(hour_effect, 0) + coalesce(weekday_effect, 0) AS yhat
FROM future
LEFT JOIN by_hour USING (source, application, h)
LEFT JOIN by_weekday USING (source, application, w)
