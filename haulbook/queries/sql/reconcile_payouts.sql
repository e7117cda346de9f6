-- uses: statements
SELECT load_id, 'null_payout' AS issue, ticket_number, count(*) AS line_count, NULL::DECIMAL(28, 2) AS amount
FROM statements WHERE final_total IS NULL GROUP BY load_id, ticket_number
UNION ALL
SELECT load_id, 'repeated', ticket_number, count(*), (sum(final_total) - max(final_total))::DECIMAL(28, 2)
FROM statements GROUP BY load_id, ticket_number HAVING count(*) > 1
UNION ALL
SELECT load_id, 'rounding', ticket_number, count(*),
       sum(final_total - subtotal - fsc_amount + dispatch_fee_total)::DECIMAL(28, 2)
FROM statements WHERE final_total != subtotal + fsc_amount - dispatch_fee_total GROUP BY load_id, ticket_number
