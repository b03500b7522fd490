SELECT * EXCLUDE (country_code) FROM $company_funding ORDER BY total_raised_usd DESC NULLS LAST, entity_id LIMIT 20
