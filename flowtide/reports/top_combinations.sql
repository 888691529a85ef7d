-- The 100 best-filled combinations, with their first ten applications and two sources.
WITH combinations AS (
    SELECT source, application, target_address, count(*) AS row_count
    FROM datapoint ANTI JOIN excluded_source USING (source)
    WHERE app_rsp_time <> 0
    GROUP BY ALL
    HAVING count(*) > 1400
), best AS (
    SELECT row_number() OVER (ORDER BY row_count DESC, source, application, target_address)::INT
               AS combination_rank, *
    FROM combinations
    QUALIFY combination_rank <= 100
)
SELECT *,
       application IN (SELECT application FROM best GROUP BY 1
                       ORDER BY min(combination_rank) LIMIT 10) AS application_chosen,
       source IN (SELECT source FROM best GROUP BY 1
                  ORDER BY min(combination_rank) LIMIT 2) AS source_chosen
FROM best
