-- The typed tickets that the ledger accepts, as it stores them.
-- uses: clean_loads
SELECT ticket.* REPLACE (
           cleaned.driver_name AS driver_name, cleaned.company_name AS company_name,
           coalesce(statement_date, delivery_date) AS statement_date
       ),
       ticket.driver_name AS raw_driver_name, ticket.company_name AS raw_company_name
FROM raw_tickets ticket JOIN clean_loads cleaned ON cleaned.ingest_seq = ticket.ingest_seq
WHERE outcome = 'accepted'
