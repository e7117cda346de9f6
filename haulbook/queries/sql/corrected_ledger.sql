WITH fixes AS (
    SELECT load_id, count(*) AS corrections,
           arg_max(COLUMNS(['company_name', 'driver_name', 'pick_up', 'drop_off', 'tons', 'statement_date']),
                   correction_id)
    FROM load_corrections
    WHERE driver_name IS NULL OR driver_name IN (SELECT driver_name FROM drivers)
    GROUP BY load_id
)
SELECT loads.* REPLACE (
           coalesce(fixes.company_name, loads.company_name) AS company_name,
           coalesce(fixes.driver_name, loads.driver_name) AS driver_name,
           coalesce(fixes.pick_up, loads.pick_up) AS pick_up,
           coalesce(fixes.drop_off, loads.drop_off) AS drop_off,
           coalesce(fixes.tons, loads.tons) AS tons,
           coalesce(fixes.statement_date, loads.statement_date) AS statement_date
       ),
       coalesce(corrections, 0) AS corrections
FROM loads LEFT JOIN fixes USING (load_id)
