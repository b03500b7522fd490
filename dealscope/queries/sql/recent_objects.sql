SELECT id, name, country_code, updated_at
FROM venture_objects
WHERE country_code = 'USA'
ORDER BY updated_at DESC NULLS FIRST, id
LIMIT 20
