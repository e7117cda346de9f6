-- uses: statements
WITH charged AS (
    SELECT *, unnest(['company', 'material', 'month']) AS dimension,
           unnest([company_name, lower(material), strftime(delivery_date, '%Y-%m')]) AS dimension_value
    FROM statements
    WHERE dispatch_fee_total IS NOT NULL
)
SELECT dimension, dimension_value, count(*) AS loads, sum(dispatch_fee_total)::DECIMAL(28, 2) AS fee,
       sum(subtotal + fsc_amount)::DECIMAL(28, 2) AS gross, fee / nullif(gross, 0) AS margin
FROM charged
GROUP BY dimension, dimension_value
