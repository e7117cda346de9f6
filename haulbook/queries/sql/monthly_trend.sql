-- uses: statements
WITH months AS (
    SELECT date_trunc('month', delivery_date)::DATE AS delivery_month,
           count(*) AS loads, sum(tons)::DECIMAL(20, 2) AS tons,
           sum(COLUMNS(['subtotal', 'fsc_amount', 'dispatch_fee_total', 'final_total']))::DECIMAL(28, 2)
    FROM statements
    GROUP BY ALL
)
SELECT this.*, this.loads - prior.loads AS loads_change,
       (this.final_total - prior.final_total)::DECIMAL(28, 2) AS final_total_change
FROM months this LEFT JOIN months prior ON prior.delivery_month = this.delivery_month - INTERVAL 1 MONTH
