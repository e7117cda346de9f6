-- uses: statements
SELECT count(*) AS loads, count(DISTINCT load_id) AS distinct_loads, sum(tons)::DECIMAL(20, 2) AS tons,
       sum(COLUMNS(['subtotal', 'fsc_amount', 'dispatch_fee_total', 'final_total']))::DECIMAL(28, 2)
FROM statements
