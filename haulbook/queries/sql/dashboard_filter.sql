-- uses: statements
SELECT statement_recipient, statement_date,
       count(*) AS loads, sum(tons)::DECIMAL(20, 2) AS tons,
       sum(COLUMNS(['subtotal', 'fsc_amount', 'dispatch_fee_total', 'final_total']))::DECIMAL(28, 2)
FROM statements
WHERE company_name IN ('House Fleet', 'Unknown') AND statement_date BETWEEN '2025-04-01' AND '2026-03-31'
GROUP BY ALL
