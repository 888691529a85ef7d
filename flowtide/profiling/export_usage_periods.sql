-- Every usage row with its period and calendar columns.
SELECT CASE WHEN time_stamp - min(time_stamp) OVER () < 30 * 86400000::BIGINT THEN 1 ELSE 2 END
           AS period,
       hour(epoch_ms(time_stamp))::INT AS hour,
       (isodow(epoch_ms(time_stamp)) - 1)::INT AS weekday,
       *
FROM application_usage
