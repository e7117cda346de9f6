-- Each submission gets a whole registry of its own.
-- uses: submission_outcomes, typed_names, merge_driver_edits, check_driver_edits
WITH asked AS (
    SELECT submission_id, typed.ticket_number, received_at,
           person.typed_key AS driver_key, firm.typed_key AS company_key
    FROM parse_tickets typed
    SEMI JOIN (FROM submission_outcomes WHERE outcome = 'accepted') USING (submission_id)
    JOIN (SELECT DISTINCT submission_id, received_at FROM ticket_payloads) USING (submission_id)
    LEFT JOIN typed_names person ON person.name = typed.driver_name
    LEFT JOIN typed_names firm ON firm.name = typed.company_name
), versions AS (
    SELECT driver_id, driver_name, company_name FROM drivers
    UNION ALL BY NAME
    SELECT driver_id, driver_name, edit.company_name, edit_id, edited_at
    FROM check_driver_edits edit JOIN driver_edits USING (edit_id) JOIN merge_driver_edits USING (driver_name)
    WHERE problem IS NULL
), registries AS (
    FROM asked JOIN versions ON edited_at IS NULL OR edited_at <= received_at
    QUALIFY row_number() OVER (PARTITION BY submission_id, driver_id ORDER BY edit_id DESC NULLS LAST) = 1
), winners AS (
    SELECT submission_id, driver_id, driver_name, company_name, edit_id
    FROM registries
    JOIN typed_names person ON person.name = driver_name
    JOIN typed_names firm ON firm.name = company_name
    WHERE contains(lower(person.registry_key), lower(driver_key))
      AND contains(lower(firm.registry_key), lower(company_key))
    QUALIFY row_number() OVER (
        PARTITION BY submission_id ORDER BY person.registry_key != driver_key, length(driver_name), driver_id
    ) = 1
)
SELECT submission_id, ticket_number, driver_id, coalesce(driver_name, 'Unknown') AS driver_name,
       coalesce(company_name, 'Unknown') AS company_name, edit_id
FROM asked LEFT JOIN winners USING (submission_id)
