-- The 90 newest hourly mean response times of each tracked series.
WITH points AS (
    SELECT source, application, epoch_ms(time_stamp) AS ds, avg(app_rsp_time) AS y
    FROM datapoint
    WHERE application IN ('DNS', 'DHCP', 'Radius', 'LDAP', 'Kerberos')
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY source, application ORDER BY ds DESC)::INT AS recency,
       count(*) OVER (PARTITION BY source, application) >= 90 AS ready
FROM points
WHERE y <> 0
QUALIFY recency <= 90
