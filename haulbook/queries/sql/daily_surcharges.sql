-- The one surcharge row that keeps each delivery day, as an interval of that day.
SELECT id, fsc_percentage, delivery_date AS start_date, delivery_date AS end_date
FROM fsc_rates given JOIN (SELECT DISTINCT delivery_date FROM loads) ON delivery_date BETWEEN start_date AND end_date
QUALIFY row_number() OVER (PARTITION BY delivery_date ORDER BY given.start_date DESC, id DESC) = 1
