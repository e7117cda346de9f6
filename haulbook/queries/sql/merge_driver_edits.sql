-- uses: check_driver_edits
WITH latest AS (
    SELECT *, min(edit_id) OVER (PARTITION BY driver_name) AS first_edit
    FROM check_driver_edits
    WHERE problem IS NULL
    QUALIFY edit_id = max(edit_id) OVER (PARTITION BY driver_name)
), merged AS (
    FROM drivers ANTI JOIN latest USING (driver_name)
    UNION ALL BY NAME
    SELECT latest.*, driver_id FROM latest JOIN drivers USING (driver_name)
    UNION ALL BY NAME
    SELECT *, (SELECT coalesce(max(driver_id), 0) FROM drivers) + row_number() OVER (ORDER BY first_edit) AS driver_id
    FROM latest ANTI JOIN drivers USING (driver_name)
)
SELECT driver_name, driver_id, company_name, truck_number, is_active, statement_type FROM merged
UNION ALL
SELECT 'Unknown', coalesce(max(driver_id), 0) + 1, 'Unknown', NULL, true, 'company' FROM merged
HAVING count(*) FILTER (driver_name = 'Unknown') = 0
