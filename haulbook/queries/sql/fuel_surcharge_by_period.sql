-- uses: priced_lines
SELECT id AS fsc_id, fsc_percentage, start_date, end_date,
       (SELECT count(*) FROM loads WHERE delivery_date BETWEEN start_date AND end_date) AS loads,
       count(load_id) AS line_count, count(*) FILTER (fsc_amount != 0) AS charged_lines,
       sum(subtotal)::DECIMAL(28, 2) AS subtotal, sum(fsc_amount)::DECIMAL(28, 2) AS fsc_amount
FROM fsc_rates LEFT JOIN priced_lines ON priced_lines.fsc_id = id
GROUP BY id, fsc_percentage, start_date, end_date
