SELECT funding.*, company.id AS company_id, name, country_code
FROM funding_rounds funding
JOIN venture_objects company ON entity_id = trim(object_id, ' ')
