-- The winning driver for every pair of names that a ticket, a submission or the registry holds.
-- uses: registry_keys
WITH pairs AS (
    SELECT driver_name AS typed_driver, company_name AS typed_company FROM raw_tickets
    UNION SELECT driver_name, company_name FROM parse_tickets
    UNION SELECT driver_name, company_name FROM drivers
)
SELECT typed_driver, typed_company, driver_id, driver_name, company_name
FROM pairs
JOIN typed_names person ON person.name = typed_driver
JOIN typed_names firm ON firm.name = typed_company
JOIN registry_keys
  ON contains(lower(person_key), lower(person.typed_key)) AND contains(lower(firm_key), lower(firm.typed_key))
QUALIFY row_number() OVER (
    PARTITION BY typed_driver, typed_company ORDER BY person_key != person.typed_key, length(driver_name), driver_id
) = 1
