-- uses: name_trigrams
WITH pieces AS (SELECT * FROM drivers JOIN name_trigrams ON name = driver_name)
SELECT one.driver_id AS first_id, other.driver_id AS second_id,
       count(*) / (one.trigrams + other.trigrams - count(*)) AS similarity,
       one.company_name = other.company_name AS same_company
FROM pieces one JOIN pieces other ON one.trigram = other.trigram AND one.driver_id < other.driver_id
GROUP BY first_id, second_id, same_company, one.trigrams, other.trigrams
HAVING similarity >= 0.7
