-- uses: ledger_after_corrections, queue_after_corrections
SELECT load.* REPLACE (
           if(released, answer.driver_name, load.driver_name) AS driver_name,
           if(released, answer.company_name, load.company_name) AS company_name
       )
FROM ledger_after_corrections load LEFT JOIN queue_after_corrections answer ON answer.load_id = load.load_id
