SELECT funding.*, company.id AS company_id, if(name <> '', name, company.id) AS company_name,
       if(country_code <> '', country_code, 'UNK') AS country
FROM funding_rounds funding
JOIN venture_objects company ON object_id IN (company.id, entity_id)
