-- Ten equal-width bins of every usage measure, without total rows.
WITH details AS (
    SELECT COLUMNS('_count$|_rsp_time$') FROM application_usage
    WHERE target IS NULL OR target NOT IN ('TOTAL', 'FULL-TOTAL')
), cells AS (
    SELECT * FROM details UNPIVOT INCLUDE NULLS (x FOR measure IN (COLUMNS(*)))
), ranges AS (
    SELECT measure, min(x)::HUGEINT AS lo, max(x)::HUGEINT AS hi,
           CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END::DOUBLE AS margin
    FROM cells
    WHERE x IS NOT NULL
    GROUP BY measure
), counts AS (
    SELECT measure,
           CASE WHEN lo = hi THEN 5 ELSE least(9, 10 * (x - lo) // (hi - lo)) END::INT AS bin,
           count(*) AS n
    FROM cells JOIN ranges USING (measure)
    WHERE x IS NOT NULL
    GROUP BY ALL
)
SELECT measure, bin,
       lo - margin + bin * (hi - lo + 2 * margin) / 10 AS lower_edge,
       lo - margin + (bin + 1) * (hi - lo + 2 * margin) / 10 AS upper_edge,
       coalesce(n, 0) AS n_values, log10(n) AS log_count
FROM (SELECT *, unnest(range(10))::INT AS bin FROM ranges) LEFT JOIN counts USING (measure, bin)
