-- uses: single_drivers
SELECT DISTINCT twin.driver_name, kept.driver_name AS kept_name
FROM drivers twin JOIN single_drivers kept ON lower(kept.driver_name) = lower(twin.driver_name)
