-- uses: priced_lines, rerouted_lines
WITH old AS (
    SELECT statement_recipient AS payee, count(*) AS line_count, sum(final_total) AS payout
    FROM priced_lines GROUP BY 1
), new AS (
    SELECT statement_recipient AS payee, count(*) AS line_count, sum(final_total) AS payout
    FROM rerouted_lines GROUP BY 1
)
SELECT coalesce(old.payee, new.payee) AS statement_recipient,
       coalesce(old.line_count, 0) AS lines_before, coalesce(new.line_count, 0) AS lines_after,
       old.payout::DECIMAL(28, 2) AS payout_before, new.payout::DECIMAL(28, 2) AS payout_after,
       (coalesce(new.payout, 0) - coalesce(old.payout, 0))::DECIMAL(28, 2) AS adjustment
FROM old FULL JOIN new ON old.payee IS NOT DISTINCT FROM new.payee
WHERE lines_before != lines_after OR payout_before IS DISTINCT FROM payout_after
