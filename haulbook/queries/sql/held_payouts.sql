-- uses: priced_lines
WITH held AS (
    SELECT company_name, if(subtotal IS NULL, 'no_price', 'no_fee') AS cause,
           if(subtotal IS NULL, rate_id, NULL) AS rate_id, tons, subtotal + fsc_amount AS gross, delivery_date,
           (SELECT max(f.end_date) FROM dispatch_rates f
            WHERE l.subtotal IS NOT NULL AND f.company_name = l.company_name AND f.driver_name IS NULL
              AND f.start_date <= f.end_date AND f.end_date < l.delivery_date) AS last_covered
    FROM priced_lines l
    WHERE final_total IS NULL
)
SELECT company_name, cause, rate_id, count(*) AS line_count, sum(tons)::DECIMAL(20, 2) AS tons,
       sum(gross)::DECIMAL(28, 2) AS gross_held, min(delivery_date) AS first_delivery,
       max(delivery_date) AS last_delivery
FROM held
GROUP BY company_name, cause, rate_id, last_covered
