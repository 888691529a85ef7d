-- Each source's 100 endpoints with the most hours of measured traffic.
WITH points AS (
    SELECT source, target_address, time_stamp, sum(byte_count) AS bytes
    FROM datapoint
    WHERE app_rsp_time <> 0
    GROUP BY ALL
)
SELECT source,
       row_number() OVER (PARTITION BY source ORDER BY count(*) DESC, target_address)::INT
           AS target_rank,
       target_address, count(*) AS n_points, sum(bytes)::BIGINT AS byte_sum
FROM points
WHERE bytes <> 0
GROUP BY source, target_address
QUALIFY target_rank <= 100
