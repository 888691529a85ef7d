-- Each day of both stores after appending the feeds and trimming the flows to 90 days.
WITH flows AS (
    SELECT *, false AS appended FROM datapoint
    UNION ALL
    SELECT *, true FROM datapoint_feed WHERE time_stamp > (SELECT max(time_stamp) FROM datapoint)
), stored AS (
    SELECT 'datapoint' AS store, time_stamp, target_address, byte_count, appended
    FROM flows
    WHERE time_stamp >= (SELECT max(time_stamp) FROM flows) - 90 * 86400000::BIGINT
    UNION ALL
    SELECT 'target_attribute', time_stamp, target_address, NULL, false FROM target_attribute
    UNION ALL
    SELECT 'target_attribute', time_stamp, target_address, NULL, true
    FROM attribute_feed
    WHERE time_stamp > (SELECT max(time_stamp) FROM target_attribute)
)
SELECT store, epoch_ms(time_stamp)::DATE AS day, count(*) AS n_rows,
       count(*) FILTER (appended) AS n_appended, count(DISTINCT target_address) AS n_targets,
       sum(byte_count)::BIGINT AS byte_sum
FROM stored
GROUP BY 1, 2
