-- The current row of each attribute id, and what the feed did to it.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY attribute_id
        ORDER BY time_stamp DESC, from_feed DESC, source DESC NULLS LAST,
                 target_address DESC NULLS LAST, target_type DESC NULLS LAST,
                 location DESC NULLS LAST, detailed_location DESC NULLS LAST,
                 device_type DESC NULLS LAST, profile DESC NULLS LAST, username DESC NULLS LAST,
                 user_data1 DESC NULLS LAST, user_data2 DESC NULLS LAST) AS place
    FROM (SELECT *, false AS from_feed FROM target_attribute
          UNION ALL SELECT *, true FROM attribute_feed)
), winners AS (
    SELECT * EXCLUDE (from_feed, place) FROM ranked WHERE place = 1
), stored_winners AS (
    SELECT * EXCLUDE (from_feed, place) FROM ranked WHERE NOT from_feed
    QUALIFY place = min(place) OVER (PARTITION BY attribute_id)
), unchanged AS (
    SELECT * FROM winners INTERSECT SELECT * FROM stored_winners
)
SELECT *,
       CASE WHEN attribute_id NOT IN (SELECT attribute_id FROM target_attribute) THEN 'inserted'
            WHEN attribute_id IN (SELECT attribute_id FROM unchanged) THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM winners
