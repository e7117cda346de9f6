-- uses: load_values
WITH pairs AS (
    SELECT load_id, first(worth ORDER BY priority_rank) AS agreed,
           first(worth ORDER BY priority_rank) FILTER (NOT is_contract) AS listed,
           agreed + listed IS NOT NULL AS compared
    FROM load_values
    GROUP BY load_id
    HAVING bool_or(is_contract)
)
SELECT company_name, count(*) AS contract_loads, count(*) FILTER (compared) AS compared_loads,
       (sum(agreed) FILTER (compared))::DECIMAL(28, 2) AS contract_subtotal,
       (sum(listed) FILTER (compared))::DECIMAL(28, 2) AS generic_subtotal,
       (contract_subtotal - generic_subtotal)::DECIMAL(28, 2) AS premium
FROM pairs JOIN loads USING (load_id)
GROUP BY company_name
