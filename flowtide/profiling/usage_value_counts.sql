-- The values of every text column of the usage table, ranked by their rows.
WITH texts AS (
    SELECT source, "zone", target_type, target, subtarget, user_data FROM application_usage
)
SELECT column_name, column_value, count(*) AS n_rows,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, column_value)
           AS value_rank
FROM texts UNPIVOT (column_value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name, column_value
