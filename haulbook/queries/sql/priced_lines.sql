-- Every statement line, with the load's own columns and the ids of the rows that priced it.
WITH best AS (
    SELECT load_id, arg_max(rate_id, (rates.company_name IS NOT NULL, start_date, rate_id)) AS rate_id
    FROM loads
    JOIN rates ON [lower(loads.pick_up), lower(loads.drop_off)] = [lower(rates.pick_up), lower(rates.drop_off)]
    WHERE delivery_date BETWEEN start_date AND end_date
      AND coalesce(rates.company_name = loads.company_name, rates.company_name IS NULL)
    GROUP BY load_id
), payees AS (
    SELECT load_id, driver_id, statement_type
    FROM loads JOIN drivers ON lower(drivers.driver_name) = lower(loads.driver_name)
), fuel AS (
    SELECT load_id, id AS fsc_id, fsc_percentage
    FROM loads JOIN fsc_rates ON delivery_date BETWEEN start_date AND end_date
), fees AS (
    SELECT load_id, id, fee_percentage, dispatch_rates.driver_name = loads.driver_name AS personal
    FROM loads JOIN dispatch_rates USING (company_name)
    WHERE delivery_date BETWEEN start_date AND end_date
)
SELECT loads.*, driver_id, rate_id, fsc_id, driver_fee_id, company_fee_id, apply_fsc,
       if(statement_type = 'individual', driver_name, company_name) AS statement_recipient,
       if(rate_type = 'flat', NULL, rate_per_ton) AS rate,
       if(rate_type = 'flat', rate_per_ton, round(tons::DECIMAL(20, 2) * rate_per_ton, 2))::DECIMAL(18, 2) AS subtotal,
       coalesce(driver_fee, company_fee) AS active_dispatch_rate,
       if(company_name = 'House Fleet' OR NOT apply_fsc OR fsc_id IS NULL, 0, fsc_percentage)::DECIMAL(5, 2)
           AS active_fsc_rate,
       if(apply_fsc, subtotal::DECIMAL(20, 2) * active_fsc_rate * 0.01, 0) AS exact_surcharge,
       (subtotal + exact_surcharge) * active_dispatch_rate * 0.01 AS exact_fee,
       round(exact_surcharge, 2)::DECIMAL(18, 2) AS fsc_amount,
       round(exact_fee, 2)::DECIMAL(18, 2) AS dispatch_fee_total,
       round(subtotal + exact_surcharge - exact_fee, 2)::DECIMAL(18, 2) AS final_total
FROM loads
JOIN best USING (load_id)
JOIN (SELECT rate_id, rate_per_ton, rate_type, apply_fsc FROM rates) USING (rate_id)
JOIN payees USING (load_id)
LEFT JOIN fuel USING (load_id)
LEFT JOIN (SELECT load_id, id AS driver_fee_id, fee_percentage AS driver_fee FROM fees WHERE personal) USING (load_id)
LEFT JOIN (
    SELECT load_id, id AS company_fee_id, fee_percentage AS company_fee FROM fees WHERE personal IS NULL
) USING (load_id)
