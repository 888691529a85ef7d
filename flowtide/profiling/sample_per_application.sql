-- The first 12 flows of every application.
SELECT application,
       row_number() OVER (
           PARTITION BY application
           ORDER BY time_stamp, source, target_address, byte_count, app_rsp_time
       )::INT AS row_position,
       time_stamp, source, target_address, byte_count, app_rsp_time
FROM datapoint
QUALIFY row_position <= 12
