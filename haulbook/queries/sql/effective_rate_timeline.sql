-- A run can only begin on a start date or the day after an end date, and only stop the day before one.
WITH lane_rates AS (
    SELECT *, (lower(pick_up), lower(drop_off), company_name) AS rivals FROM rates
), days AS (
    SELECT DISTINCT rivals, unnest([start_date - 1, start_date, end_date, end_date + 1]) AS day FROM lane_rates
), winners AS (
    SELECT days.rivals, day, arg_max(rate_id, (start_date, rate_id)) AS rate_id
    FROM days
    LEFT JOIN lane_rates ON days.rivals IS NOT DISTINCT FROM lane_rates.rivals AND day BETWEEN start_date AND end_date
    GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY rivals ORDER BY day)
              - row_number() OVER (PARTITION BY rate_id ORDER BY day) AS run
    FROM winners
)
SELECT rate_id, valid_from, valid_to, lower(pick_up) AS pick_up, lower(drop_off) AS drop_off, company_name,
       rate_per_ton, rate_type
FROM (SELECT rate_id, min(day) AS valid_from, max(day) AS valid_to FROM runs GROUP BY rate_id, run)
JOIN rates USING (rate_id)
