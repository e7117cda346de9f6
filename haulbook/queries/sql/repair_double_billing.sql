-- uses: priced_lines, repaired_lines
WITH before AS (
    SELECT load_id, count(*) AS lines_before, sum(final_total)::DECIMAL(28, 2) AS payout_before
    FROM priced_lines GROUP BY load_id
)
SELECT load_id, driver_name, statement_recipient, statement_date, active_dispatch_rate, active_fsc_rate, final_total,
       lines_before, payout_before,
       (coalesce(final_total, 0) - coalesce(payout_before, 0))::DECIMAL(28, 2) AS adjustment
FROM repaired_lines FULL JOIN before USING (load_id)
