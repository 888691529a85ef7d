-- Each source's busiest hour of each day.
WITH hourly AS (
    SELECT source, epoch_ms(time_stamp) AS ds, sum(byte_count) AS bytes
    FROM datapoint
    WHERE application IN ('DNS', 'DHCP', 'Radius', 'LDAP', 'Kerberos') AND app_rsp_time <> 0
    GROUP BY ALL
)
SELECT source, ds::DATE AS day, max(bytes) / 28800 AS peak_bandwidth,
       first(ds ORDER BY bytes DESC, ds) AS peak_ds, count(*) AS n_hours
FROM hourly
WHERE bytes <> 0
GROUP BY 1, 2
