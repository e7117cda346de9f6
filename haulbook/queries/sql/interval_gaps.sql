-- A gap begins after an interval if all the rivals that end later also start later than the next day.
-- uses: price_intervals
SELECT one.price_table, one.pick_up, one.drop_off, one.company_name, one.driver_name, one.end_date + 1 AS gap_start,
       min(later.start_date) - 1 AS gap_end, (min(later.start_date) - one.end_date - 1)::INTEGER AS gap_days
FROM price_intervals one
JOIN price_intervals later ON one.rivals IS NOT DISTINCT FROM later.rivals AND later.end_date > one.end_date
GROUP BY 1, 2, 3, 4, 5, one.end_date
HAVING gap_days > 0
