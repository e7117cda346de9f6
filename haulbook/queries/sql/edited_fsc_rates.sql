-- uses: merge_price_edits
SELECT row_id AS id, amount::DECIMAL(5, 2) AS fsc_percentage, start_date, end_date
FROM merge_price_edits WHERE price_table = 'fsc_rates'
