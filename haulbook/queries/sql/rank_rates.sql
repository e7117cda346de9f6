SELECT load_id, rate_id,
       row_number() OVER (
           PARTITION BY load_id ORDER BY rates.company_name NULLS LAST, start_date DESC, rate_id DESC
       )::INTEGER AS priority_rank,
       rates.company_name IS NOT NULL AS is_contract, rate_per_ton, rate_type
FROM loads JOIN rates ON [lower(loads.pick_up), lower(loads.drop_off)] = [lower(rates.pick_up), lower(rates.drop_off)]
WHERE delivery_date BETWEEN start_date AND end_date
  AND coalesce(rates.company_name = loads.company_name, rates.company_name IS NULL)
