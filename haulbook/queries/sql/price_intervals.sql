-- The rows of the three price tables that hold a day. Rows with equal `rivals` compete for the same loads.
SELECT *, (price_table, pick_up, drop_off, company_name, driver_name) AS rivals
FROM (
    SELECT 'rates' AS price_table, rate_id AS id, lower(pick_up) AS pick_up, lower(drop_off) AS drop_off, company_name,
           rate_per_ton AS amount, start_date, end_date
    FROM rates
    UNION ALL BY NAME SELECT 'fsc_rates' AS price_table, * RENAME (fsc_percentage AS amount) FROM fsc_rates
    UNION ALL BY NAME SELECT 'dispatch_rates' AS price_table, * RENAME (fee_percentage AS amount) FROM dispatch_rates
)
WHERE start_date <= end_date
