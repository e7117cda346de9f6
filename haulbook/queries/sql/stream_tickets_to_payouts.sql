-- uses: lines_with_submissions
SELECT statement_recipient, count(DISTINCT ticket_number) AS tickets, count(*) AS line_count,
       sum(COLUMNS(['subtotal', 'fsc_amount', 'dispatch_fee_total', 'final_total']))::DECIMAL(28, 2),
       max(delivery_date) AS last_delivery
FROM lines_with_submissions
WHERE is_new
GROUP BY ALL
