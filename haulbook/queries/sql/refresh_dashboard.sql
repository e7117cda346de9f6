-- uses: statements
WITH lines AS (
    SELECT * REPLACE (lower(pick_up) AS pick_up, lower(drop_off) AS drop_off),
           date_trunc('month', delivery_date)::DATE AS delivery_month
    FROM statements
)
SELECT CASE WHEN grouping(delivery_month) = 0 THEN 'month' WHEN grouping(pick_up) = 0 THEN 'route' ELSE 'scorecard' END
           AS panel,
       grouping(company_name) = 1 AS all_companies, company_name, delivery_month, pick_up, drop_off,
       count(*) AS loads, sum(tons)::DECIMAL(20, 2) AS tons,
       sum(COLUMNS(['subtotal', 'fsc_amount', 'dispatch_fee_total', 'final_total']))::DECIMAL(28, 2)
FROM lines
GROUP BY GROUPING SETS ((), (delivery_month), (pick_up, drop_off)), ROLLUP (company_name)
HAVING count(*) > 0
