-- uses: lines_with_submissions
SELECT statement_recipient, date_trunc('month', statement_date)::DATE AS statement_month,
       count(*) AS line_count, count(*) FILTER (is_new) AS new_lines,
       sum(COLUMNS(['subtotal', 'fsc_amount', 'dispatch_fee_total', 'final_total']))::DECIMAL(28, 2)
FROM lines_with_submissions
GROUP BY ALL
