-- The time span and the gaps of each source in the flow and usage tables.
WITH stamps AS (
    SELECT 'datapoint' AS table_name, source, time_stamp FROM datapoint
    UNION ALL
    SELECT 'application_usage', source, time_stamp FROM application_usage
), steps AS (
    SELECT *, time_stamp - lag(time_stamp) OVER (
        PARTITION BY table_name, source ORDER BY time_stamp) AS step
    FROM stamps
)
SELECT table_name, source, count(*) AS n_rows, epoch_ms(min(time_stamp)) AS first_ds,
       epoch_ms(max(time_stamp)) AS last_ds, count(DISTINCT time_stamp) AS n_hours,
       (max(time_stamp) - min(time_stamp)) // 3600000 + 1 - n_hours AS missing_hours,
       greatest(max(step) // 3600000 - 1, 0) AS longest_gap
FROM steps
GROUP BY table_name, source
