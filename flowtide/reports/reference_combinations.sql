-- The combinations with enough measured rows, outside the excluded sources.
WITH combinations AS (
    SELECT source, application, target_address, count(*) AS row_count
    FROM datapoint ANTI JOIN excluded_source USING (source)
    WHERE app_rsp_time <> 0
    GROUP BY ALL
    HAVING count(*) > 1400
)
SELECT *, 1 AS count_flag FROM combinations
