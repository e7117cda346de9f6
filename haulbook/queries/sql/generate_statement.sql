-- uses: statements
SELECT row_number() OVER (ORDER BY delivery_date, load_id, active_fsc_rate) AS line_no,
       load_id, delivery_date, ticket_number, 'TRK' || truck_number AS truck, material, pick_up, drop_off, tons, rate,
       subtotal, (active_fsc_rate * 0.01)::DECIMAL(7, 4) AS fsc_fraction, fsc_amount,
       upper(statement_recipient) AS title,
       strftime(min(statement_date) OVER (), '%m/%d/%Y')
           || strftime(max(statement_date) OVER (), ' to %m/%d/%Y') AS period,
       (sum(subtotal) OVER ())::DECIMAL(28, 2) AS subtotal_sum, (sum(fsc_amount) OVER ())::DECIMAL(28, 2) AS fsc_sum
FROM statements
WHERE statement_recipient = 'House Fleet' AND statement_date BETWEEN '2026-01-01' AND '2026-06-30'
