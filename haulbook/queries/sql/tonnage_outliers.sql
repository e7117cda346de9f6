WITH usual AS (
    SELECT driver_name, list(tons ORDER BY tons)[(count(*) + 1) // 2] AS usual_tons
    FROM loads WHERE tons > 0 GROUP BY ALL
)
SELECT load_id, ticket_number, driver_name, tons, usual_tons, if(tons > 0, 'too_heavy', 'not_positive') AS reason
FROM loads LEFT JOIN usual USING (driver_name)
WHERE tons <= 0 OR tons > 3 * usual_tons
