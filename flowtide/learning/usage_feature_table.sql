-- The complete detail rows of the usage table, with their text columns as codes.
SELECT time_stamp, COLUMNS('_count$|_rsp_time$'),
       hour(epoch_ms(time_stamp))::INT AS hour,
       (isodow(epoch_ms(time_stamp)) - 1)::INT AS weekday,
       dense_rank() OVER (ORDER BY source) - 1 AS source_code,
       dense_rank() OVER (ORDER BY target_type) - 1 AS target_type_code,
       dense_rank() OVER (ORDER BY target) - 1 AS target_code,
       dense_rank() OVER (ORDER BY subtarget) - 1 AS subtarget_code,
       dense_rank() OVER (ORDER BY user_data) - 1 AS user_data_code
FROM application_usage
WHERE target NOT IN ('TOTAL', 'FULL-TOTAL') AND COLUMNS(* EXCLUDE ("zone")) IS NOT NULL
