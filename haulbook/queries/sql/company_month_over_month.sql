-- uses: statements
WITH months AS (
    SELECT company_name, date_trunc('month', delivery_date)::DATE AS delivery_month, count(*) AS loads,
           sum(coalesce(subtotal, 0))::DECIMAL(28, 2) AS subtotal
    FROM statements
    GROUP BY ALL
)
SELECT this.*, this.loads - prior.loads AS loads_change,
       (this.subtotal - prior.subtotal) / nullif(abs(prior.subtotal), 0) AS subtotal_growth,
       rank() OVER (PARTITION BY this.delivery_month ORDER BY this.subtotal DESC) AS revenue_rank
FROM months this
LEFT JOIN months prior
  ON prior.delivery_month = this.delivery_month - INTERVAL 1 MONTH
 AND prior.company_name IS NOT DISTINCT FROM this.company_name
