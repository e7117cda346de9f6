-- uses: statements, request_windows
WITH windows AS (
    SELECT DISTINCT first_day AS window_start, last_day AS window_end
    FROM request_windows WHERE NOT bounded OR first_day <= last_day
), lines AS (
    SELECT * REPLACE (lower(pick_up) AS pick_up, lower(drop_off) AS drop_off),
           date_trunc('month', delivery_date)::DATE AS delivery_month
    FROM statements JOIN windows ON window_start IS NULL OR statement_date BETWEEN window_start AND window_end
)
SELECT window_start, window_end,
       CASE WHEN grouping(delivery_month) = 0 THEN 'month' WHEN grouping(pick_up) = 0 THEN 'route' ELSE 'scorecard' END
           AS panel,
       delivery_month, pick_up, drop_off, count(*) AS loads, sum(tons)::DECIMAL(20, 2) AS tons,
       sum(COLUMNS(['subtotal', 'fsc_amount', 'dispatch_fee_total', 'final_total']))::DECIMAL(28, 2)
FROM lines
GROUP BY window_start, window_end, GROUPING SETS ((), (delivery_month), (pick_up, drop_off))
