-- uses: price_row_versions
WITH surviving AS (
    SELECT *, if(row_id IS NULL, edit_id, NULL) AS new_edit_id
    FROM price_row_versions
    QUALIFY row_number() OVER (PARTITION BY price_table, row_id, new_edit_id ORDER BY edit_id DESC NULLS LAST) = 1
        AND edit_type IS DISTINCT FROM 'delete'
), last_ids AS (
    SELECT price_table, coalesce(max(row_id), 0) AS last_id FROM price_row_versions GROUP BY ALL
)
SELECT price_table,
       coalesce(row_id, last_id + row_number() OVER (PARTITION BY price_table, row_id ORDER BY new_edit_id)) AS row_id,
       new_edit_id, pick_up, drop_off, company_name, driver_name, amount, rate_type, apply_fsc, start_date, end_date
FROM surviving JOIN last_ids USING (price_table)
