-- uses: rank_rates
SELECT load_id, ticket_number, unpriced.company_name, delivery_date, unpriced.pick_up, unpriced.drop_off, tons,
       CASE WHEN count(rate_id) = 0 THEN 'unknown_lane'
            WHEN bool_or(rates.company_name IS NULL OR rates.company_name = unpriced.company_name) THEN 'out_of_range'
            ELSE 'other_company' END AS reason
FROM (FROM loads ANTI JOIN rank_rates USING (load_id)) unpriced
LEFT JOIN rates ON [lower(unpriced.pick_up), lower(unpriced.drop_off)] = [lower(rates.pick_up), lower(rates.drop_off)]
GROUP BY 1, 2, 3, 4, 5, 6, 7
