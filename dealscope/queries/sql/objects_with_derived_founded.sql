SELECT id, entity_type, name, country_code, founded_at,
       coalesce(founded_at, list_min(list_filter(
           [first_milestone_at, first_funding_at, created_at::DATE], lambda day: day <> DATE '1900-01-01'
       ))) AS derived_founded_at
FROM venture_objects
