-- uses: merge_price_edits
SELECT row_id AS id, company_name, driver_name, amount::DECIMAL(5, 2) AS fee_percentage, start_date, end_date
FROM merge_price_edits WHERE price_table = 'dispatch_rates'
