-- uses: requested_lines
WITH windows AS (SELECT DISTINCT recipient, bounded, first_day, last_day FROM requested_lines), covered AS (
    SELECT statement_recipient, final_total, (
        SELECT count(*) FROM windows
        WHERE recipient = statement_recipient AND (NOT bounded OR statement_date BETWEEN first_day AND last_day)
    ) AS covers
    FROM priced_lines
    WHERE statement_recipient IS NOT NULL
)
SELECT statement_recipient, count(*) FILTER (covers = 0) AS uncovered_lines, count(*) FILTER (covers = 1) AS once_lines,
       count(*) FILTER (covers > 1) AS multiple_lines,
       (sum(final_total) FILTER (covers = 0))::DECIMAL(28, 2) AS uncovered_payout,
       (sum(final_total) FILTER (covers > 1))::DECIMAL(28, 2) AS multiple_payout
FROM covered
GROUP BY ALL
