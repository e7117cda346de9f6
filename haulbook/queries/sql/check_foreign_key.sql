WITH mentions AS (
    SELECT 'loads' AS table_name, load_id AS id, driver_name FROM loads
    UNION ALL SELECT 'raw_tickets', ingest_seq, driver_name FROM raw_tickets
    UNION ALL SELECT 'load_corrections', correction_id, driver_name FROM load_corrections
    UNION ALL SELECT 'dispatch_rates', id, driver_name FROM dispatch_rates
)
SELECT table_name, driver_name, count(*) AS violations, min(id) AS first_id,
       lower(driver_name) IN (SELECT lower(driver_name) FROM drivers) AS case_only
FROM mentions ANTI JOIN drivers USING (driver_name)
WHERE driver_name IS NOT NULL
GROUP BY table_name, driver_name
