-- uses: priced_lines
SELECT load_id, driver_id, fsc_id, driver_fee_id, company_fee_id, rate_id,
       count(*) OVER (PARTITION BY load_id) AS line_count
FROM priced_lines
