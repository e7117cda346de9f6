-- The registry without twins.
FROM drivers
QUALIFY row_number() OVER (PARTITION BY lower(driver_name) ORDER BY driver_name != 'Unknown', driver_id) = 1
