-- What each source has before and after the flow store is cut to 90 days.
WITH marked AS (
    SELECT *, time_stamp >= max(time_stamp) OVER () - 90 * 86400000::BIGINT AS kept FROM datapoint
)
SELECT source, count(*) AS n_before, count(*) FILTER (kept) AS n_kept,
       min(time_stamp) FILTER (kept) AS first_time_stamp,
       (sum(byte_count) FILTER (kept))::BIGINT AS byte_sum
FROM marked
GROUP BY source
