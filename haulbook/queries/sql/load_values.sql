-- What each load is worth under each of its candidate rates.
-- uses: rank_rates
SELECT load_id, priority_rank, is_contract,
       if(rate_type = 'flat', rate_per_ton, round(tons::DECIMAL(20, 2) * rate_per_ton, 2))::DECIMAL(18, 2) AS worth
FROM rank_rates JOIN loads USING (load_id)
