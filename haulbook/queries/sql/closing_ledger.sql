-- The ledger after all office work, with the first complete ticket of each new number. Typed tickets come first.
-- uses: ledger_after_rematch, edited_name_winners
WITH offered AS (
    SELECT *, 1 AS feed FROM raw_tickets
    UNION ALL BY NAME
    SELECT * RENAME (submission_id AS ingest_seq), 2 AS feed FROM parse_tickets WHERE problems IS NULL
), accepted AS (
    FROM offered ANTI JOIN loads USING (ticket_number)
    WHERE COLUMNS(['delivery_date', 'truck_number', 'ticket_number', 'pick_up', 'drop_off', 'tons']) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticket_number ORDER BY feed, ingest_seq) = 1
)
FROM ledger_after_rematch
UNION ALL BY NAME
SELECT (SELECT coalesce(max(load_id), 0) FROM loads) + row_number() OVER () AS load_id,
       coalesce(winner.driver_name, 'Unknown') AS driver_name, coalesce(winner.company_name, 'Unknown') AS company_name,
       delivery_date, pick_up, drop_off, tons
FROM accepted ticket
LEFT JOIN edited_name_winners winner ON typed_driver = ticket.driver_name AND typed_company = ticket.company_name
