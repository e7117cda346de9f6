-- uses: statements
SELECT lower(pick_up) AS pick_up, lower(drop_off) AS drop_off, count(*) AS loads,
       count(DISTINCT company_name) AS companies, sum(tons)::DECIMAL(20, 2) AS tons,
       sum(COLUMNS(['subtotal', 'fsc_amount', 'dispatch_fee_total', 'final_total']))::DECIMAL(28, 2),
       sum(subtotal) / nullif(sum(tons) FILTER (subtotal IS NOT NULL), 0) AS subtotal_per_ton
FROM statements
GROUP BY 1, 2
