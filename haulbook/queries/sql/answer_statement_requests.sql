-- uses: requested_lines
SELECT request_id, request.recipient,
       CASE WHEN request.bounded AND (request.first_day IS NULL OR request.last_day IS NULL) THEN 'bad_dates'
            WHEN count(load_id) > 0 THEN 'ok' ELSE 'empty' END AS status,
       upper(replace(request.recipient, 'ß', 'ss')) AS title,
       strftime(min(statement_date), '%m/%d/%Y') || strftime(max(statement_date), ' to %m/%d/%Y') AS period,
       count(load_id) AS line_count,
       sum(subtotal)::DECIMAL(28, 2) AS subtotal, sum(fsc_amount)::DECIMAL(28, 2) AS fsc_amount
FROM request_windows request LEFT JOIN requested_lines USING (request_id)
GROUP BY request_id, request.recipient, request.bounded, request.first_day, request.last_day
