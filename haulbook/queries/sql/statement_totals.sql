-- uses: statements
SELECT statement_recipient, upper(replace(statement_recipient, 'ß', 'ss')) AS title,
       min(statement_date) AS period_start, max(statement_date) AS period_end,
       strftime(period_start, '%m/%d/%Y') || strftime(period_end, ' to %m/%d/%Y') AS period,
       count(*) AS line_count, count(*) - count(final_total) AS unpaid_lines,
       sum(COLUMNS(['subtotal', 'fsc_amount', 'dispatch_fee_total', 'final_total']))::DECIMAL(28, 2)
FROM statements
GROUP BY statement_recipient
