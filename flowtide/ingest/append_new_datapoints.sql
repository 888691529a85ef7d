-- The feed rows above the flow store's high-water mark.
SELECT * FROM datapoint_feed WHERE time_stamp > (SELECT max(time_stamp) FROM datapoint)
