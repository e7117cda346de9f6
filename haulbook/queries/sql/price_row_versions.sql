-- The stored price rows, which have no edit id, and the valid edits to them.
-- uses: check_price_edits
SELECT price_table, row_id, edit_type, checked.* FROM price_edits JOIN check_price_edits checked USING (edit_id)
WHERE problem IS NULL
UNION ALL BY NAME SELECT 'rates' AS price_table, * RENAME (rate_id AS row_id, rate_per_ton AS amount) FROM rates
UNION ALL BY NAME SELECT 'fsc_rates' AS price_table, * RENAME (id AS row_id, fsc_percentage AS amount) FROM fsc_rates
UNION ALL BY NAME
SELECT 'dispatch_rates' AS price_table, * RENAME (id AS row_id, fee_percentage AS amount) FROM dispatch_rates
