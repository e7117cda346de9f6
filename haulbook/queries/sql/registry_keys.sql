-- uses: typed_names
SELECT drivers.*, person.registry_key AS person_key, firm.registry_key AS firm_key,
       person.typed_key AS folded_person_key, firm.typed_key AS folded_firm_key
FROM drivers
JOIN typed_names person ON person.name = driver_name
JOIN typed_names firm ON firm.name = company_name
