-- uses: price_intervals
SELECT one.price_table, one.id AS first_id, other.id AS second_id,
       greatest(one.start_date, other.start_date) AS overlap_start, least(one.end_date, other.end_date) AS overlap_end,
       one.amount IS NOT DISTINCT FROM other.amount AS same_amount
FROM price_intervals one
JOIN price_intervals other ON one.rivals IS NOT DISTINCT FROM other.rivals AND one.id < other.id
WHERE overlap_start <= overlap_end
