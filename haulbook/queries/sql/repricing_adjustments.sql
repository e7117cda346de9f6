-- uses: priced_lines, repriced_lines
WITH old AS (SELECT load_id, count(*) AS line_count, sum(final_total) AS payout FROM priced_lines GROUP BY load_id),
     new AS (SELECT load_id, count(*) AS line_count, sum(final_total) AS payout FROM repriced_lines GROUP BY load_id)
SELECT load_id, company_name, driver_name, statement_date,
       coalesce(old.line_count, 0) AS lines_before, coalesce(new.line_count, 0) AS lines_after,
       old.payout::DECIMAL(28, 2) AS payout_before, new.payout::DECIMAL(28, 2) AS payout_after,
       (coalesce(new.payout, 0) - coalesce(old.payout, 0))::DECIMAL(28, 2) AS adjustment
FROM loads LEFT JOIN old USING (load_id) LEFT JOIN new USING (load_id)
WHERE lines_before != lines_after OR payout_before IS DISTINCT FROM payout_after
