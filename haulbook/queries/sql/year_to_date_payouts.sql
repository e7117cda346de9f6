-- uses: statements
WITH dated AS (
    SELECT statement_recipient, statement_date, count(*) AS line_count,
           sum(coalesce(dispatch_fee_total, 0))::DECIMAL(28, 2) AS dispatch_fee_total,
           sum(coalesce(final_total, 0))::DECIMAL(28, 2) AS final_total
    FROM statements
    WHERE statement_recipient IS NOT NULL AND statement_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(dispatch_fee_total) OVER so_far)::DECIMAL(28, 2) AS fee_to_date,
       (sum(final_total) OVER so_far)::DECIMAL(28, 2) AS payout_to_date
FROM dated
WINDOW so_far AS (PARTITION BY statement_recipient, year(statement_date) ORDER BY statement_date)
