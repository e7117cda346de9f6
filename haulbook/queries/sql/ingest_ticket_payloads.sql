-- uses: submission_outcomes
SELECT submission_id, outcome, ticket_number, company_name, driver_name, delivery_date, statement_date, tons
FROM submission_outcomes
