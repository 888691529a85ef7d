-- The daily peaks of the eight nightly reports.
WITH tracked AS (
    SELECT * FROM datapoint WHERE application IN ('DNS', 'DHCP', 'Radius', 'LDAP', 'Kerberos')
), located AS (
    SELECT tracked.*, location
    FROM tracked
    LEFT JOIN (SELECT DISTINCT attribute_id, location FROM target_attribute
               WHERE location IS NOT NULL) ON attribute_id = target_attribute_id
), hourly(report, source, application, location, time_stamp, y) AS (
    SELECT 'p1', source, application, NULL, time_stamp, avg(app_rsp_time) FROM tracked GROUP BY ALL
    UNION ALL
    SELECT 'p2', source, NULL, NULL, time_stamp, count(DISTINCT application)
    FROM datapoint GROUP BY ALL
    UNION ALL
    SELECT 'p3', source, application, NULL, time_stamp, count(DISTINCT target_address)
    FROM tracked GROUP BY ALL
    UNION ALL
    SELECT 'p6', NULL, NULL, location, time_stamp, count(DISTINCT target_address)
    FROM located GROUP BY ALL
    UNION ALL
    SELECT 'p7', NULL, NULL, location, time_stamp, sum(byte_count) / 28800
    FROM located WHERE app_rsp_time <> 0 GROUP BY ALL
    UNION ALL
    SELECT 'p8', source, NULL, NULL, time_stamp, count(DISTINCT target_address)
    FROM tracked GROUP BY ALL
    UNION ALL
    SELECT 'p9', source, NULL, NULL, time_stamp, sum(byte_count) / 28800
    FROM tracked WHERE app_rsp_time <> 0 GROUP BY ALL
    UNION ALL
    SELECT 'p10', source, application, NULL, time_stamp, sum(byte_count) / 28800
    FROM tracked WHERE app_rsp_time <> 0 GROUP BY ALL
)
SELECT report, source, application, location, epoch_ms(time_stamp)::DATE AS day,
       max(y) AS peak, count(*) AS n_hours
FROM hourly
WHERE y <> 0
GROUP BY ALL
