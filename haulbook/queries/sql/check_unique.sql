SELECT ticket_number, count(load_id) AS ledger_rows, count(ingest_seq) AS feed_rows,
       min(ingest_seq) AS first_seq, max(ingest_seq) AS last_seq,
       count(DISTINCT (delivery_date, pick_up, drop_off, tons)) AS versions
FROM (FROM loads UNION ALL BY NAME FROM raw_tickets)
WHERE ticket_number IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
