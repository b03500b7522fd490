SELECT * FROM $investor_deals ORDER BY deals DESC, investor_id NULLS LAST LIMIT 20
