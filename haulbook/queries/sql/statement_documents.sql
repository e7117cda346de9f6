-- What each recipient's document holds.
-- uses: export_statements
SELECT statement_recipient, upper(replace(statement_recipient, 'ß', 'ss')) AS title,
       strftime(min(statement_date), '%m/%d/%Y') || strftime(max(statement_date), ' to %m/%d/%Y') AS period,
       count(*) AS line_count, arg_min(load_id, line_no) AS first_load_id, arg_max(load_id, line_no) AS last_load_id,
       sum(COLUMNS(['subtotal', 'fsc_amount']))::DECIMAL(28, 2)
FROM export_statements JOIN (SELECT load_id, statement_date FROM loads) USING (load_id)
GROUP BY statement_recipient
