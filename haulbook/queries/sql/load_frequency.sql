WITH days AS (
    SELECT driver_name, delivery_date, count(*) AS hauled,
           lead(delivery_date) OVER (PARTITION BY driver_name ORDER BY delivery_date) - delivery_date - 1 AS idle
    FROM loads
    GROUP BY driver_name, delivery_date
)
SELECT driver_id, driver_name, company_name, coalesce(sum(hauled), 0)::BIGINT AS loads, count(hauled) AS active_days,
       coalesce(max(hauled), 0) AS most_in_a_day, min(delivery_date) AS first_delivery,
       max(delivery_date) AS last_delivery, max(idle)::INTEGER AS longest_idle_days
FROM drivers LEFT JOIN days USING (driver_name)
GROUP BY ALL
