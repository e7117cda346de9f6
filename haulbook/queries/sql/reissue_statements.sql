-- The whole ledger is priced in each of three states, and each state's lines are compared with those before.
-- uses: priced_lines, corrected_lines, corrected_repriced_lines
WITH states AS (
    SELECT 1 AS state, * FROM priced_lines
    UNION ALL BY NAME SELECT 2 AS state, * FROM corrected_lines
    UNION ALL BY NAME SELECT 3 AS state, * FROM corrected_repriced_lines
), printed AS (
    SELECT state, statement_recipient, load_id, delivery_date, statement_date, ticket_number, truck_number, material,
           pick_up, drop_off, tons, rate, active_fsc_rate, subtotal, fsc_amount, dispatch_fee_total, final_total
    FROM states
    WHERE statement_recipient IS NOT NULL AND statement_date BETWEEN '2026-01-01' AND '2026-06-30'
), amended AS (
    SELECT * EXCLUDE (side), sum(side) AS sign
    FROM (SELECT *, 1 AS side FROM printed UNION ALL SELECT * REPLACE (state + 1 AS state), -1 FROM printed)
    WHERE state <= 3
    GROUP BY ALL
), tallies AS (
    SELECT state, statement_recipient, sum(greatest(sign, 0))::BIGINT AS lines_added,
           sum(greatest(-sign, 0))::BIGINT AS lines_withdrawn,
           coalesce(sum(sign::INTEGER * final_total), 0)::DECIMAL(28, 2) AS payout_change
    FROM amended
    WHERE sign != 0
    GROUP BY ALL
), totals AS (
    SELECT state, statement_recipient, count(*) AS lines,
           sum(COLUMNS(['subtotal', 'fsc_amount', 'dispatch_fee_total', 'final_total']))::DECIMAL(28, 2)
    FROM printed
    GROUP BY ALL
)
SELECT statement_recipient, (row_number() OVER revisions)::INTEGER AS revision,
       (dense_rank() OVER (ORDER BY state))::INTEGER AS issue,
       CASE WHEN lines IS NULL THEN 'withdrawn' WHEN lag(lines) OVER revisions > 0 THEN 'revised' ELSE 'issued' END
           AS status,
       lines_added, lines_withdrawn, payout_change, coalesce(lines, 0) AS line_count,
       subtotal, fsc_amount, dispatch_fee_total, final_total
FROM tallies LEFT JOIN totals USING (state, statement_recipient)
WINDOW revisions AS (PARTITION BY statement_recipient ORDER BY state)
