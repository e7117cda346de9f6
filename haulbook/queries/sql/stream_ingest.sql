-- uses: accepted_tickets
SELECT ticket_number, ingest_seq, company_name, driver_name, delivery_date, statement_date, truck_number, pick_up,
       drop_off, tons
FROM accepted_tickets
