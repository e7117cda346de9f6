-- uses: corrected_ledger
SELECT load_id, ticket_number, delivery_date, company_name, driver_name, pick_up, drop_off, tons, statement_date,
       corrections
FROM corrected_ledger
