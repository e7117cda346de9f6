-- uses: accepted_tickets
WITH keepers AS (
    SELECT *, 'ledger' AS kept_in FROM loads UNION ALL BY NAME SELECT *, 'batch' AS kept_in FROM accepted_tickets
)
SELECT ticket.ingest_seq, ticket.ticket_number, kept_in,
       concat_ws(',',
           if(cleaned.driver_name != kept.driver_name, 'driver_name', NULL),
           if(ticket.delivery_date != kept.delivery_date, 'delivery_date', NULL),
           if(lower(ticket.pick_up) != lower(kept.pick_up), 'pick_up', NULL),
           if(lower(ticket.drop_off) != lower(kept.drop_off), 'drop_off', NULL),
           if(ticket.tons != kept.tons, 'tons', NULL)
       ) AS changed_fields,
       (ticket.tons - kept.tons)::DECIMAL(20, 2) AS tons_difference
FROM raw_tickets ticket
JOIN clean_loads cleaned ON cleaned.ingest_seq = ticket.ingest_seq AND outcome = 'duplicate'
JOIN keepers kept ON kept.ticket_number = ticket.ticket_number
WHERE changed_fields != ''
