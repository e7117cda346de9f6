-- Every state is priced in full.
-- uses: priced_lines, rerouted_lines, lines_after_edits, lines_after_corrections, lines_after_rematch, closing_lines
WITH lines AS (
    SELECT 0 AS state, statement_recipient, final_total FROM priced_lines
    UNION ALL SELECT 1, statement_recipient, final_total FROM rerouted_lines
    UNION ALL SELECT 2, statement_recipient, final_total FROM lines_after_edits
    UNION ALL SELECT 3, statement_recipient, final_total FROM lines_after_corrections
    UNION ALL SELECT 4, statement_recipient, final_total FROM lines_after_rematch
    UNION ALL SELECT 5, statement_recipient, final_total FROM closing_lines
)
SELECT statement_recipient,
       count(*) FILTER (state = 0) AS opening_lines,
       sum(if(state = 0, paid, 0))::DECIMAL(28, 2) AS opening_payout,
       sum(if(state = 1, paid, 0) - if(state = 0, paid, 0))::DECIMAL(28, 2) AS registry_change,
       sum(if(state = 2, paid, 0) - if(state = 1, paid, 0))::DECIMAL(28, 2) AS price_change,
       sum(if(state = 3, paid, 0) - if(state = 2, paid, 0))::DECIMAL(28, 2) AS correction_change,
       sum(if(state = 4, paid, 0) - if(state = 3, paid, 0))::DECIMAL(28, 2) AS rematch_change,
       sum(if(state = 5, paid, 0) - if(state = 4, paid, 0))::DECIMAL(28, 2) AS intake_change,
       count(*) FILTER (state = 5) AS closing_lines,
       sum(if(state = 5, paid, 0))::DECIMAL(28, 2) AS closing_payout
FROM (SELECT *, coalesce(final_total, 0) AS paid FROM lines)
GROUP BY statement_recipient
