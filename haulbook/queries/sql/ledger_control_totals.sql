-- uses: statements
WITH priced AS (
    SELECT load_id, count(*) AS line_count, count(final_total) AS paid, sum(tons) AS line_tons
    FROM statements GROUP BY ALL
)
SELECT date_trunc('month', delivery_date)::DATE AS delivery_month, count(*) AS ledger_loads,
       count(*) FILTER (line_count IS NULL) AS dropped_loads, count(*) FILTER (paid = 0) AS held_loads,
       count(*) FILTER (paid > 0) AS payable_loads, coalesce(sum(line_count - 1), 0)::BIGINT AS extra_lines,
       sum(tons)::DECIMAL(20, 2) AS ledger_tons,
       coalesce(sum(tons) FILTER (line_count IS NULL), 0)::DECIMAL(20, 2) AS dropped_tons,
       coalesce(sum(line_tons), 0)::DECIMAL(20, 2) AS statement_tons
FROM loads LEFT JOIN priced USING (load_id)
GROUP BY ALL
