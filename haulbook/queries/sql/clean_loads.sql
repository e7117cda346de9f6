-- uses: resolve_names
WITH checked AS (
    SELECT ingest_seq, ticket_number,
           CASE WHEN delivery_date IS NULL THEN 'delivery_date' WHEN truck_number IS NULL THEN 'truck_number'
                WHEN ticket_number IS NULL THEN 'ticket_number' WHEN pick_up IS NULL THEN 'pick_up'
                WHEN drop_off IS NULL THEN 'drop_off' WHEN tons IS NULL THEN 'tons' END AS missing
    FROM raw_tickets
), decided AS (
    SELECT *, CASE WHEN missing IS NOT NULL THEN missing
                   WHEN ticket_number IN (SELECT ticket_number FROM loads) THEN 'ledger'
                   WHEN row_number() OVER (PARTITION BY ticket_number, missing ORDER BY ingest_seq) > 1 THEN 'batch'
              END AS reason
    FROM checked
)
SELECT ingest_seq, ticket_number, company_name, driver_name,
       CASE WHEN missing IS NOT NULL THEN 'rejected'
            WHEN reason IS NULL THEN 'accepted' ELSE 'duplicate' END AS outcome,
       reason
FROM decided JOIN resolve_names USING (ingest_seq)
