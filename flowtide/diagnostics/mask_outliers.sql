-- Each hour's bytes, and what the median rule and the upper-quartile rule leave of them.
WITH points AS (
    SELECT source, application, epoch_ms(time_stamp) AS ds, sum(byte_count)::BIGINT AS bytes
    FROM datapoint
    WHERE app_rsp_time <> 0
    GROUP BY ALL
    HAVING sum(byte_count) <> 0
), spread AS (
    SELECT source, application, max(bytes) - median(bytes) AS reach, 2 * median(bytes) AS by_median,
           2 * quantile_cont(bytes, 0.75) AS by_quartile
    FROM points
    GROUP BY ALL
)
SELECT source, application, ds, bytes AS y,
       CASE WHEN reach < by_median OR bytes < by_median THEN bytes END AS y_median_rule,
       CASE WHEN reach < by_quartile OR bytes < by_quartile THEN bytes END AS y_quartile_rule
FROM points JOIN spread USING (source, application)
