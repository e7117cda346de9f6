-- Every request with each of its lines.
-- uses: request_windows, priced_lines
SELECT *
FROM request_windows JOIN priced_lines ON statement_recipient = recipient
WHERE NOT bounded OR statement_date BETWEEN first_day AND last_day
