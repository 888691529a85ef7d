-- What each source and hour receives when the feed is merged into the flow store.
WITH inserted AS (
    SELECT source, time_stamp, count(*) AS n_inserted, sum(byte_count)::BIGINT AS inserted_bytes
    FROM (SELECT * FROM datapoint_feed EXCEPT ALL SELECT * FROM datapoint)
    GROUP BY ALL
), stored AS (
    SELECT source, time_stamp, count(*) AS n_before FROM datapoint GROUP BY ALL
)
SELECT source, time_stamp, n_inserted, inserted_bytes,
       n_inserted + coalesce(n_before, 0) AS n_rows,
       time_stamp <= (SELECT max(time_stamp) FROM datapoint) AS late
FROM inserted LEFT JOIN stored USING (source, time_stamp)
