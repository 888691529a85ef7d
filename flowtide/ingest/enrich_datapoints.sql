-- Every flow with every attribute row of its id.
SELECT d.time_stamp, d.source, d.target_address, d.application, d.target_attribute_id,
       d.byte_count, d.app_rsp_time, a.time_stamp AS attribute_time_stamp,
       a.source AS attribute_source, a.target_address AS attribute_address,
       a.target_type, a.location, a.device_type, a.username
FROM datapoint d LEFT JOIN target_attribute a ON a.attribute_id = d.target_attribute_id
