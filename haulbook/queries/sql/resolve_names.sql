-- uses: name_winners
SELECT ingest_seq, driver_id,
       coalesce(winner.driver_name, 'Unknown') AS driver_name, coalesce(winner.company_name, 'Unknown') AS company_name
FROM raw_tickets ticket
LEFT JOIN name_winners winner ON typed_driver = ticket.driver_name AND typed_company = ticket.company_name
