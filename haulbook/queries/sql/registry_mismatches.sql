WITH issues AS (
    SELECT driver_id, driver_name, tons, delivery_date, unnest([
        if(loads.company_name IS NULL OR loads.company_name != drivers.company_name, 'company', NULL),
        if(loads.truck_number != drivers.truck_number, 'truck', NULL),
        if(is_active = false, 'inactive', NULL)
    ]) AS issue
    FROM loads JOIN drivers USING (driver_name)
    WHERE driver_name != 'Unknown'
)
SELECT driver_id, issue, driver_name, count(*) AS loads, sum(tons)::DECIMAL(20, 2) AS tons,
       min(delivery_date) AS first_delivery, max(delivery_date) AS last_delivery
FROM issues
WHERE issue IS NOT NULL
GROUP BY ALL
