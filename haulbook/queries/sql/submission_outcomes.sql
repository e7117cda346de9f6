-- Every submission with its resolved names, filled statement date and outcome.
-- uses: name_winners
WITH checked AS (
    SELECT *, problems IS NOT NULL OR delivery_date IS NULL OR truck_number IS NULL OR ticket_number IS NULL
              OR pick_up IS NULL OR drop_off IS NULL OR tons IS NULL AS rejected
    FROM parse_tickets
)
SELECT ticket.* REPLACE (
           coalesce(winner.driver_name, 'Unknown') AS driver_name,
           coalesce(winner.company_name, 'Unknown') AS company_name,
           coalesce(statement_date, delivery_date) AS statement_date
       ),
       CASE WHEN rejected THEN 'rejected'
            WHEN ticket_number IN (SELECT ticket_number FROM loads) THEN 'duplicate'
            WHEN row_number() OVER (PARTITION BY ticket_number, rejected ORDER BY submission_id) > 1 THEN 'duplicate'
            ELSE 'accepted' END AS outcome
FROM checked ticket
LEFT JOIN name_winners winner ON typed_driver = ticket.driver_name AND typed_company = ticket.company_name
