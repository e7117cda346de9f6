-- uses: load_values
SELECT load_id, ticket_number, delivery_date, raw_driver_name, raw_company_name, ticket_image_url,
       count(*) OVER (PARTITION BY raw_driver_name, raw_company_name) AS same_names, worth AS subtotal
FROM loads LEFT JOIN (FROM load_values WHERE priority_rank = 1) USING (load_id)
WHERE driver_name = 'Unknown'
