-- The scores of the training mean as a forecast of 24 held-out response times.
WITH points AS (
    SELECT source, application, target_address, time_stamp, app_rsp_time AS y,
           row_number() OVER (PARTITION BY source, application, target_address
                              ORDER BY time_stamp DESC, app_rsp_time DESC) AS age
    FROM datapoint
    WHERE app_rsp_time > 0
), train AS (
    SELECT source, application, target_address, max(age) AS series_length, avg(y) AS train_mean,
           max(time_stamp) AS last_seen
    FROM points
    WHERE age > 24
    GROUP BY ALL
)
SELECT source, application, target_address, series_length, count(*) AS n_scored, train_mean,
       sqrt(avg(pow(y - train_mean, 2))) AS mean_rmse,
       avg(100 * abs(y - train_mean) / y) AS mean_mape
FROM points JOIN train USING (source, application, target_address)
WHERE series_length > 1400 AND age <= 24 AND (time_stamp - last_seen) / 3600000 BETWEEN 1 AND 24
GROUP BY ALL
