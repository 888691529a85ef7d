WITH appended AS (
    SELECT * FROM datapoint
    UNION ALL
    SELECT * FROM datapoint_feed
    WHERE coalesce(time_stamp > (SELECT max(time_stamp) FROM datapoint), true)
), flows AS (
    SELECT 'old' AS side, * FROM datapoint
    UNION ALL
    SELECT 'new', * FROM appended
    WHERE time_stamp >= (SELECT max(time_stamp) FROM appended) - 90 * 86400000::BIGINT
), sites AS (
    SELECT unnest(['old', 'new']) AS side, attribute_id, location FROM target_attribute
    UNION
    SELECT 'new', attribute_id, location FROM attribute_feed
    WHERE coalesce(time_stamp > (SELECT max(time_stamp) FROM target_attribute), true)
), metrics AS (
    SELECT flows.side, location, epoch_ms(time_stamp) AS ds,
           count(DISTINCT target_address) AS users,
           nullif(sum(byte_count) FILTER (app_rsp_time <> 0), 0) / 28800 AS rate
    FROM flows
    LEFT JOIN sites
        ON sites.side = flows.side AND attribute_id = target_attribute_id AND location IS NOT NULL
    WHERE application IN ('DNS', 'DHCP', 'Radius', 'LDAP', 'Kerberos')
    GROUP BY ALL
), hours AS (
    SELECT location, ds,
           max(users) FILTER (side = 'old') AS old_user_count,
           max(rate) FILTER (side = 'old') AS old_bandwidth,
           max(users) FILTER (side = 'new') AS user_count,
           max(rate) FILTER (side = 'new') AS bandwidth
    FROM metrics
    GROUP BY ALL
)
SELECT *,
       CASE WHEN old_user_count IS NULL THEN 'inserted'
            WHEN user_count IS NULL THEN 'deleted'
            WHEN user_count = old_user_count AND bandwidth IS NOT DISTINCT FROM old_bandwidth
                THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM hours
