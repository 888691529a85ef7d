-- The repeated and conflicting hours of each combination.
WITH hours AS (
    SELECT source, application, target_address, time_stamp, count(*) AS n,
           count(DISTINCT flow) AS versions
    FROM datapoint flow
    GROUP BY source, application, target_address, time_stamp
)
SELECT source, application, target_address, sum(n)::BIGINT AS n_rows, count(*) AS n_hours,
       max(n) AS max_rows_per_hour, count(*) FILTER (n >= 2) AS n_repeated_hours,
       count(*) FILTER (versions >= 2) AS n_conflicting_hours
FROM hours
GROUP BY ALL
