WITH docs AS (
    SELECT edit_id, CASE WHEN json_valid(row_json) THEN if(json_type(row_json) = 'OBJECT', row_json, NULL) END AS doc
    FROM driver_edits
), members AS (
    SELECT *, if(NOT json_exists(doc, 'is_active'), 'true', doc ->> 'is_active') AS flag FROM docs
)
SELECT edit_id, doc ->> 'company_name' AS company_name, doc ->> 'driver_name' AS driver_name,
       doc ->> 'truck_number' AS truck_number,
       if(flag IN ('true', 'false'), flag = 'true', NULL) AS is_active,
       if(NOT json_exists(doc, 'statement_type'), 'company', doc ->> 'statement_type') AS statement_type,
       CASE WHEN doc IS NULL THEN 'json'
            WHEN company_name IS NULL THEN 'company_name'
            WHEN driver_name IS NULL THEN 'driver_name'
            WHEN flag NOT IN ('true', 'false') THEN 'is_active'
            WHEN statement_type NOT IN ('company', 'individual') THEN 'statement_type' END AS problem
FROM members
