-- Each day of both stores after a backfill of the 90 days before last midnight.
WITH upstream AS (
    SELECT 'datapoint' AS store, time_stamp, target_address, byte_count FROM datapoint
    UNION ALL
    SELECT 'target_attribute', time_stamp, target_address, NULL FROM target_attribute
), today AS (
    SELECT epoch_ms(max(time_stamp))::DATE AS day FROM datapoint
)
SELECT store, epoch_ms(time_stamp)::DATE AS day, count(*) AS n_rows,
       count(DISTINCT target_address) AS n_targets, min(time_stamp) AS first_time_stamp,
       max(time_stamp) AS last_time_stamp, sum(byte_count)::BIGINT AS byte_sum
FROM upstream
WHERE (SELECT day FROM today) - epoch_ms(time_stamp)::DATE BETWEEN 1 AND 90
GROUP BY 1, 2
