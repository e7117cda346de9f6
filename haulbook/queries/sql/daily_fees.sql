-- The one fee row per company and driver that keeps each delivery day, as an interval of that day.
-- uses: kept_names
SELECT id, company_name, payee AS driver_name, fee_percentage, delivery_date AS start_date, delivery_date AS end_date
FROM (
    SELECT *, coalesce(kept_name, driver_name) AS payee FROM dispatch_rates LEFT JOIN kept_names USING (driver_name)
) given
JOIN (SELECT DISTINCT company_name, delivery_date FROM loads) USING (company_name)
WHERE delivery_date BETWEEN given.start_date AND given.end_date
QUALIFY row_number() OVER (PARTITION BY company_name, payee, delivery_date ORDER BY given.start_date DESC, id DESC) = 1
