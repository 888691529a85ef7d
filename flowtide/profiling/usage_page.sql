-- The 100 usage rows after the middle of the table.
SELECT row_number() OVER (
           ORDER BY time_stamp, source, target_type NULLS FIRST, target NULLS FIRST,
                    subtarget NULLS FIRST, byte_count NULLS FIRST, app_rsp_time NULLS FIRST
       ) AS row_position,
       time_stamp, source, target_type, target, subtarget, byte_count, app_rsp_time
FROM application_usage
QUALIFY row_position - count(*) OVER () // 2 BETWEEN 1 AND 100
