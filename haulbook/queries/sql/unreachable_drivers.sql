-- uses: name_winners
SELECT own.driver_id, own.driver_name, own.company_name,
       if(winner.driver_id IS NULL, 'no_match', 'shadowed') AS problem,
       winner.driver_id AS winner_id, winner.driver_name AS winner_name
FROM drivers own
LEFT JOIN name_winners winner ON typed_driver = own.driver_name AND typed_company = own.company_name
WHERE own.driver_id IS DISTINCT FROM winner.driver_id
