WITH entered AS (SELECT *, timezone('UTC', created_at)::DATE AS day, (day - delivery_date)::INTEGER AS delay FROM loads)
SELECT company_name, count(*) AS loads, count(delay) AS timed_loads, count(*) FILTER (delay = 0) AS same_day,
       count(*) FILTER (delay > 7) AS over_a_week, count(*) FILTER (day > statement_date) AS missed_statement,
       list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS median_delay,
       list(delay ORDER BY delay NULLS LAST)[(9 * count(delay) + 9) // 10] AS p90_delay
FROM entered
GROUP BY company_name
