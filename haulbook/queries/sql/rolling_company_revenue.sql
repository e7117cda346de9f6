-- uses: statements
WITH days AS (
    SELECT company_name, delivery_date, count(*) AS loads, sum(coalesce(subtotal, 0))::DECIMAL(28, 2) AS subtotal
    FROM statements
    GROUP BY ALL
)
SELECT this.*, sum(recent.loads)::BIGINT AS loads_28d, sum(recent.subtotal)::DECIMAL(28, 2) AS subtotal_28d
FROM days this
JOIN days recent
  ON recent.company_name IS NOT DISTINCT FROM this.company_name
 AND this.delivery_date - recent.delivery_date BETWEEN 0 AND 27
GROUP BY ALL
