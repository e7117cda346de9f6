-- uses: merge_price_edits
SELECT row_id AS rate_id, pick_up, drop_off, company_name, amount AS rate_per_ton, rate_type, apply_fsc, start_date,
       end_date
FROM merge_price_edits WHERE price_table = 'rates'
