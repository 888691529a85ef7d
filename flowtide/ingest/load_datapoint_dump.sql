-- The status and typed values of each line of the flow export.
WITH split AS (
    SELECT line_id,
           [nullif(nullif(x, ''), '\N') FOR x IN string_split(raw_line, chr(9))] AS fields
    FROM datapoint_dump
), judged AS (
    SELECT line_id, fields,
           CASE WHEN fields IS NULL OR len(fields) <> 16 THEN 'bad_shape'
                WHEN len([x FOR x IN list_concat(fields[1:1], fields[7:15])
                          IF x IS NOT NULL AND (NOT regexp_full_match(x, '-?[0-9]+')
                                                OR try_cast(x AS BIGINT) IS NULL)]) > 0
                    THEN 'bad_number'
                WHEN list_count(list_concat(fields[1:2], fields[4:5], fields[8:15])) < 12
                    THEN 'missing_value'
                ELSE 'ok' END AS status
    FROM split
)
SELECT line_id,
       status,
       f[1]::BIGINT AS time_stamp,
       f[2] AS source,
       f[3] AS "zone",
       f[4] AS target_address,
       f[5] AS application,
       f[6] AS applicationgroup,
       f[7]::BIGINT AS target_attribute_id,
       f[8]::BIGINT AS byte_count,
       f[9]::BIGINT AS tx_byte_count,
       f[10]::BIGINT AS rx_byte_count,
       f[11]::BIGINT AS flow_count,
       f[12]::BIGINT AS tx_flow_count,
       f[13]::BIGINT AS rx_flow_count,
       f[14]::BIGINT AS tcp_rsp_time,
       f[15]::BIGINT AS app_rsp_time,
       f[16] AS user_data
FROM (SELECT line_id, status, CASE WHEN status = 'ok' THEN fields END AS f FROM judged)
