SELECT * FROM drivers
UNION ALL BY NAME
SELECT 'Unknown' AS driver_name, 'company' AS statement_type WHERE 'Unknown' NOT IN (SELECT driver_name FROM drivers)
