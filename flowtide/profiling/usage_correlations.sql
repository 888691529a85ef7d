-- Pearson's correlation of every two usage measures, the hour and the weekday.
WITH details AS MATERIALIZED (
    SELECT row_number() OVER () AS id, COLUMNS('_count$|_rsp_time$'),
           hour(epoch_ms(time_stamp)) AS hour, isodow(epoch_ms(time_stamp)) - 1 AS weekday
    FROM application_usage
    WHERE target IS NULL OR target NOT IN ('TOTAL', 'FULL-TOTAL')
), cells AS (
    SELECT * FROM details UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(* EXCLUDE (id))))
), pairs AS (
    SELECT a.name AS variable_a, b.name AS variable_b, a.x + 0 * b.x AS xa, b.x + 0 * a.x AS xb
    FROM cells a JOIN cells b USING (id)
)
SELECT variable_a, variable_b, count(xa) AS n_pairs,
       CASE WHEN min(xa) < max(xa) AND min(xb) < max(xb) THEN corr(xa, xb) END AS correlation
FROM pairs
GROUP BY variable_a, variable_b
