WITH targeted AS (
    SELECT *, coalesce(price_table IN ('rates', 'fsc_rates', 'dispatch_rates')
                       AND (edit_type = 'upsert' OR edit_type = 'delete' AND row_id IS NOT NULL), false) AS has_target,
           CASE WHEN has_target AND edit_type = 'upsert' AND json_valid(row_json)
                THEN if(json_type(row_json) = 'OBJECT', row_json, NULL) END AS doc,
           if(price_table = 'rates', doc, NULL) AS rate_doc,
           if(price_table = 'dispatch_rates', doc, NULL) AS fee_doc
    FROM price_edits
), members AS (
    SELECT *,
           nullif(trim(CASE price_table
               WHEN 'rates' THEN doc ->> 'rate_per_ton'
               WHEN 'fsc_rates' THEN doc ->> 'fsc_percentage'
               ELSE if(NOT json_exists(doc, 'fee_percentage'), '8.00', doc ->> 'fee_percentage')
           END, ' '), '') AS amount_text,
           if(NOT json_exists(rate_doc, 'apply_fsc'), 'true', rate_doc ->> 'apply_fsc') AS flag,
           list_transform(
               [trim(if(NOT json_exists(doc, 'start_date'), '2025-01-01', doc ->> 'start_date'), ' '),
                trim(if(NOT json_exists(doc, 'end_date'), '2099-12-31', doc ->> 'end_date'), ' ')],
               lambda text: CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') THEN try_strptime(text, '%Y-%m-%d')
                                 WHEN regexp_full_match(text, '\d\d/\d\d/\d{4}') THEN try_strptime(text, '%m/%d/%Y')
                            END::DATE
           ) AS days
    FROM targeted
)
SELECT edit_id, rate_doc ->> 'pick_up' AS pick_up, rate_doc ->> 'drop_off' AS drop_off,
       coalesce(rate_doc, fee_doc) ->> 'company_name' AS company_name, fee_doc ->> 'driver_name' AS driver_name,
       CASE WHEN NOT regexp_full_match(amount_text, '[+-]?\d+(\.\d+)?') THEN NULL
            WHEN price_table = 'rates' THEN try_cast(amount_text AS DECIMAL(10, 2))
            ELSE try_cast(amount_text AS DECIMAL(5, 2)) END AS amount,
       if(NOT json_exists(rate_doc, 'rate_type'), 'per_ton', rate_doc ->> 'rate_type') AS rate_type,
       if(flag IN ('true', 'false'), flag = 'true', NULL) AS apply_fsc,
       days[1] AS start_date, days[2] AS end_date,
       CASE WHEN NOT has_target THEN 'target'
            WHEN edit_type = 'delete' THEN NULL
            WHEN doc IS NULL THEN 'json'
            WHEN price_table = 'rates' AND pick_up IS NULL THEN 'pick_up'
            WHEN price_table = 'rates' AND drop_off IS NULL THEN 'drop_off'
            WHEN price_table = 'dispatch_rates' AND company_name IS NULL THEN 'company_name'
            WHEN amount IS NULL AND (price_table != 'rates' OR amount_text IS NOT NULL) THEN 'amount'
            WHEN rate_type NOT IN ('per_ton', 'flat') THEN 'rate_type'
            WHEN flag NOT IN ('true', 'false') THEN 'apply_fsc'
            WHEN start_date IS NULL THEN 'start_date'
            WHEN end_date IS NULL THEN 'end_date' END AS problem
FROM members
