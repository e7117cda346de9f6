-- uses: kept_names
SELECT loads.* REPLACE (coalesce(kept_name, driver_name) AS driver_name)
FROM loads LEFT JOIN kept_names USING (driver_name)
