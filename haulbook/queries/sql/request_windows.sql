SELECT request_id, requested_at,
       if(statement_recipient != '', statement_recipient, 'Unknown Company') AS recipient,
       coalesce(start_date != '' AND end_date != '', false) AS bounded,
       if(bounded AND regexp_full_match(start_date, '\d{4}-\d\d-\d\d'), try_cast(start_date AS DATE), NULL)
           AS first_day,
       if(bounded AND regexp_full_match(end_date, '\d{4}-\d\d-\d\d'), try_cast(end_date AS DATE), NULL)
           AS last_day
FROM statement_requests
