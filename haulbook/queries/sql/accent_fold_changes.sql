-- uses: resolve_names
WITH folded AS (
    SELECT ingest_seq, entry.driver_id, entry.driver_name
    FROM raw_tickets ticket
    JOIN typed_names person ON person.name = ticket.driver_name
    JOIN typed_names firm ON firm.name = ticket.company_name
    JOIN registry_keys entry
      ON contains(lower(folded_person_key), lower(person.typed_key))
     AND contains(lower(folded_firm_key), lower(firm.typed_key))
    QUALIFY row_number() OVER (
        PARTITION BY ingest_seq ORDER BY folded_person_key != person.typed_key, length(entry.driver_name), driver_id
    ) = 1
)
SELECT ingest_seq, ticket.driver_name AS raw_driver_name, ticket.company_name AS raw_company_name,
       plain.driver_id, plain.driver_name,
       folded.driver_id AS folded_driver_id, coalesce(folded.driver_name, 'Unknown') AS folded_driver_name
FROM raw_tickets ticket
JOIN resolve_names plain USING (ingest_seq)
LEFT JOIN folded USING (ingest_seq)
WHERE plain.driver_id IS DISTINCT FROM folded.driver_id
