-- The endpoints that can be requested, per source and application.
WITH combinations AS (
    SELECT source, application, target_address, count(*) AS row_count
    FROM datapoint ANTI JOIN excluded_source USING (source)
    WHERE app_rsp_time <> 0
    GROUP BY ALL
    HAVING count(*) > 1400
)
SELECT source, application, count(*) AS n_targets, sum(row_count)::BIGINT AS n_rows,
       string_agg(replace(target_address, '/', '!'), ',' ORDER BY target_address) AS target_list
FROM combinations
GROUP BY ALL
