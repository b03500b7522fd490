SELECT id, name, derived_founded_at, country_code
FROM $objects_with_derived_founded
WHERE derived_founded_at IS NOT NULL
ORDER BY derived_founded_at DESC, id
LIMIT 20
