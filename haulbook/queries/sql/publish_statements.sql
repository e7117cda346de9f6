-- uses: lines_with_tickets
SELECT date_trunc('month', statement_date)::DATE AS statement_month,
       count(*) FILTER (NOT is_new) AS lines_before, count(*) AS lines_after,
       (sum(final_total) FILTER (NOT is_new))::DECIMAL(28, 2) AS payout_before,
       sum(final_total)::DECIMAL(28, 2) AS payout_after
FROM lines_with_tickets
GROUP BY ALL
