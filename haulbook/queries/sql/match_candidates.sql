-- uses: registry_keys
WITH typed AS (
    SELECT lower(person.typed_key) AS driver_key, lower(firm.typed_key) AS company_key, count(*) AS tickets
    FROM raw_tickets
    JOIN typed_names person ON person.name = driver_name
    JOIN typed_names firm ON firm.name = company_name
    GROUP BY ALL
)
SELECT driver_key, company_key, driver_id, driver_name, tickets,
       count(*) OVER (PARTITION BY driver_key, company_key) AS candidates
FROM typed
JOIN registry_keys ON contains(lower(person_key), driver_key) AND contains(lower(firm_key), company_key)
