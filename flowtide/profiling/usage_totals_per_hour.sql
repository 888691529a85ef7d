-- The sum of every usage measure per hour, without total rows.
SELECT time_stamp, hour(epoch_ms(time_stamp))::INT AS hour,
       (isodow(epoch_ms(time_stamp)) - 1)::INT AS weekday, count(*) AS n_rows,
       sum(COLUMNS('_count$|_rsp_time$'))::BIGINT
FROM application_usage
WHERE target IS NULL OR target NOT IN ('TOTAL', 'FULL-TOTAL')
GROUP BY time_stamp
