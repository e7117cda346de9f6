WITH cells AS (
    FROM (
        SELECT ingest_seq, timezone('UTC', submitted_at)::DATE AS submitted_on,
               COLUMNS(* EXCLUDE (ingest_seq, submitted_at))::VARCHAR
        FROM raw_tickets
    ) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (ingest_seq, submitted_on))))
), marked AS (
    SELECT *,
           column_name IN ('delivery_date', 'truck_number', 'ticket_number', 'pick_up', 'drop_off', 'tons') AS required
    FROM cells
)
SELECT submitted_on, column_name, required, count(*) AS tickets,
       count(*) FILTER (text IS NULL) AS null_rows, count(*) FILTER (text = '') AS empty_rows,
       min(ingest_seq) FILTER (required AND text IS NULL) AS first_violation
FROM marked
GROUP BY ALL
