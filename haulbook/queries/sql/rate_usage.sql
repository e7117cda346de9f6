-- uses: rank_rates
WITH offers AS (
    SELECT rate_id, priority_rank = 1 AS won, tons, delivery_date FROM rank_rates JOIN loads USING (load_id)
)
SELECT rate_id, CASE bool_or(won) WHEN true THEN 'used' WHEN false THEN 'outranked' ELSE 'unused' END AS status,
       count(won) AS candidate_loads, count(*) FILTER (won) AS won_loads,
       (sum(tons) FILTER (won))::DECIMAL(20, 2) AS tons,
       min(delivery_date) FILTER (won) AS first_delivery, max(delivery_date) FILTER (won) AS last_delivery
FROM rates LEFT JOIN offers USING (rate_id)
GROUP BY rate_id
