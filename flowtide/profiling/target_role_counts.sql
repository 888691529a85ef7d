-- How often each combination's endpoint was recorded as a server and as a client.
SELECT d.source, d.application, d.target_address,
       nullif(count(*) FILTER (a.target_type = 'SERVER'), 0) AS server_count,
       nullif(count(*) FILTER (a.target_type = 'CLIENT'), 0) AS client_count
FROM (SELECT DISTINCT source, application, target_address, target_attribute_id FROM datapoint) d
LEFT JOIN target_attribute a
    ON a.attribute_id = d.target_attribute_id
   AND a.source = d.source
   AND a.target_address = d.target_address
GROUP BY ALL
