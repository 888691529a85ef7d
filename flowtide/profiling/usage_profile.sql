-- The distribution of every usage measure, without total rows.
WITH details AS (
    SELECT COLUMNS('_count$|_rsp_time$') FROM application_usage
    WHERE target IS NULL OR target NOT IN ('TOTAL', 'FULL-TOTAL')
), cells AS (
    SELECT * FROM details UNPIVOT INCLUDE NULLS (x FOR measure IN (COLUMNS(*)))
)
SELECT measure, count(x) AS n_values, count(*) - count(x) AS n_nulls, avg(x) AS mean,
       stddev_samp(x) AS std, min(x) AS min_value, quantile_cont(x, 0.25) AS q25,
       quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max_value
FROM cells
GROUP BY measure
