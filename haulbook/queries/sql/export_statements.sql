-- uses: statements
SELECT statement_recipient,
       row_number() OVER (PARTITION BY statement_recipient ORDER BY delivery_date, load_id, active_fsc_rate) AS line_no,
       load_id, delivery_date, ticket_number, 'TRK' || truck_number AS truck, material, pick_up, drop_off, tons, rate,
       subtotal, (active_fsc_rate * 0.01)::DECIMAL(7, 4) AS fsc_fraction, fsc_amount
FROM statements
WHERE statement_recipient IS NOT NULL AND statement_date BETWEEN '2025-01-01' AND '2025-12-31'
