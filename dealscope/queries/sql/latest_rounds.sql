SELECT id, company_id, funded_at, name, funding_round_type, raised_amount_usd
FROM $rounds_by_entity_number
ORDER BY funded_at DESC NULLS FIRST, id, company_id
LIMIT 20
