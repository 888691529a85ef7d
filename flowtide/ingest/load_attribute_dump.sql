-- The typed values of each well-formed line of the endpoint export.
WITH split AS (
    SELECT line_id,
           [nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
            FOR x IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)] AS f
    FROM attribute_dump
    WHERE regexp_full_match(raw_line || ',', '(?:(?:"(?:[^"]|"")*"|[^,"]*),){12}')
)
SELECT line_id,
       try_cast(f[1] AS BIGINT) AS attribute_id,
       try_cast(f[2] AS BIGINT) AS time_stamp,
       f[3] AS source,
       f[4] AS target_address,
       f[5] AS target_type,
       f[6] AS location,
       f[7] AS detailed_location,
       f[8] AS device_type,
       f[9] AS profile,
       f[10] AS username,
       f[11] AS user_data1,
       f[12] AS user_data2
FROM split
WHERE regexp_full_match(f[1], '-?[0-9]+') AND try_cast(f[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[2], '-?[0-9]+') AND try_cast(f[2] AS BIGINT) IS NOT NULL
