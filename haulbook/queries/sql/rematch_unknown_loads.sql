-- uses: typed_names
WITH registry AS (
    SELECT merged.*, person.registry_key AS person_key, firm.registry_key AS firm_key
    FROM merge_driver_edits merged
    JOIN typed_names person ON person.name = driver_name
    JOIN typed_names firm ON firm.name = company_name
), queue AS (
    SELECT load_id, ticket_number, person.typed_key AS driver_key, firm.typed_key AS company_key
    FROM loads
    LEFT JOIN typed_names person ON person.name = raw_driver_name
    LEFT JOIN typed_names firm ON firm.name = raw_company_name
    WHERE driver_name = 'Unknown'
)
SELECT load_id, ticket_number, coalesce(company_name, 'Unknown') AS company_name,
       coalesce(driver_name, 'Unknown') AS driver_name, coalesce(driver_name != 'Unknown', false) AS released
FROM queue
LEFT JOIN registry ON contains(lower(person_key), lower(driver_key)) AND contains(lower(firm_key), lower(company_key))
QUALIFY row_number() OVER (PARTITION BY load_id ORDER BY person_key != driver_key, length(driver_name), driver_id) = 1
