-- uses: statements
SELECT ['recipient', 'company', 'total'][1 + grouping(company_name) + grouping(statement_recipient)] AS pool_level,
       company_name, statement_recipient, count(*) AS loads,
       sum(COLUMNS(['subtotal', 'fsc_amount', 'dispatch_fee_total', 'final_total']))::DECIMAL(28, 2)
FROM statements
GROUP BY ROLLUP (company_name, statement_recipient)
HAVING count(*) > 0
