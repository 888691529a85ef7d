-- The distinct endpoints per location and hour.
SELECT location, epoch_ms(time_stamp) AS ds, count(DISTINCT target_address) AS user_count
FROM datapoint
LEFT JOIN (SELECT DISTINCT attribute_id, location FROM target_attribute WHERE location IS NOT NULL)
    ON attribute_id = target_attribute_id
GROUP BY ALL
