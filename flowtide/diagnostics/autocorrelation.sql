-- The autocorrelation of each response-time series at lags 0 to 40.
WITH points AS (
    SELECT source, application, epoch_ms(time_stamp) AS ds, avg(app_rsp_time) AS y
    FROM datapoint
    WHERE app_rsp_time <> 0
    GROUP BY ALL
), centred AS (
    SELECT source, application, y - avg(y) OVER series AS c, count(*) OVER series AS n_points,
           row_number() OVER (PARTITION BY source, application ORDER BY ds) AS t
    FROM points
    WINDOW series AS (PARTITION BY source, application)
    QUALIFY n_points > 40 AND min(y) OVER series < max(y) OVER series
), products AS (
    SELECT a.source, a.application, a.k::INT AS lag, a.n_points, sum(a.c * b.c) AS total
    FROM (SELECT *, unnest(range(41)) AS k FROM centred) a
    JOIN centred b ON b.source = a.source AND b.application = a.application AND b.t = a.t + a.k
    GROUP BY ALL
)
SELECT source, application, lag, n_points,
       total / first(total) OVER (PARTITION BY source, application ORDER BY lag) AS acf,
       1.96 / sqrt(n_points) AS band
FROM products
