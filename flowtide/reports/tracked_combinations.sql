-- The combinations with enough rows among the tracked applications.
SELECT source, application, target_address, count(*) AS row_count, 1 AS count_flag
FROM datapoint
WHERE application IN ('DNS', 'DHCP', 'Radius', 'LDAP', 'Kerberos')
GROUP BY source, application, target_address
HAVING count(*) > 1400
