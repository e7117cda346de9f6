-- DuckDB prints fractions in its own way, so their text is read from the payload itself.
WITH submissions AS (
    SELECT DISTINCT submission_id,
           CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END AS doc
    FROM ticket_payloads
), members AS (
    SELECT submission_id, doc IS NULL AS broken, field,
           if(json_type(doc, field) = 'DOUBLE',
              regexp_extract(doc, '"' || field || '"\s*:\s*([-+.0-9eE]+)', 1), doc ->> field) AS text
    FROM submissions, unnest([
        'company_name', 'driver_name', 'delivery_date', 'truck_number', 'ticket_number', 'material',
        'pick_up', 'drop_off', 'tons', 'ticket_image_url', 'statement_date'
    ]) AS fields(field)
), typed AS (
    SELECT *, trim(text, ' ') AS bare,
           CASE WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d') THEN try_strptime(bare, '%Y-%m-%d')
                WHEN regexp_full_match(bare, '\d\d/\d\d/\d{4}') THEN try_strptime(bare, '%m/%d/%Y')
           END::DATE AS day,
           CASE WHEN regexp_full_match(bare, '[+-]?\d+(\.\d+)?') THEN try_cast(bare AS DECIMAL(10, 2)) END AS amount,
           bare != '' AND if(field = 'tons', amount IS NULL, field LIKE '%date' AND day IS NULL) AS failed
    FROM members
)
SELECT submission_id,
       max(text) FILTER (field = 'company_name') AS company_name,
       max(text) FILTER (field = 'driver_name') AS driver_name,
       max(day) FILTER (field = 'delivery_date') AS delivery_date,
       max(text) FILTER (field = 'truck_number') AS truck_number,
       max(text) FILTER (field = 'ticket_number') AS ticket_number,
       max(text) FILTER (field = 'material') AS material,
       max(text) FILTER (field = 'pick_up') AS pick_up,
       max(text) FILTER (field = 'drop_off') AS drop_off,
       max(amount) FILTER (field = 'tons') AS tons,
       max(text) FILTER (field = 'ticket_image_url') AS ticket_image_url,
       max(day) FILTER (field = 'statement_date') AS statement_date,
       if(bool_or(broken), 'payload', string_agg(
           field, ',' ORDER BY list_position(['delivery_date', 'tons', 'statement_date'], field)
       ) FILTER (failed)) AS problems
FROM typed
GROUP BY submission_id
