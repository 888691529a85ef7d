-- The distribution of each location's hourly user counts.
WITH hourly AS (
    SELECT a.location, d.time_stamp, count(DISTINCT d.target_address) AS users
    FROM datapoint d JOIN target_attribute a ON a.attribute_id = d.target_attribute_id
    WHERE a.location IS NOT NULL
    GROUP BY ALL
)
SELECT location, count(*) AS n_hours, avg(users) AS mean_users, stddev_samp(users) AS std_users,
       min(users) AS min_users, max(users) AS max_users, quantile_cont(users, 0.25) AS q25,
       quantile_cont(users, 0.5) AS q50, quantile_cont(users, 0.75) AS q75,
       quantile_cont(users, 0.95) AS q95
FROM hourly
GROUP BY location
