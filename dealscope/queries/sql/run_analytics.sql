SELECT report, position::INT AS position, nullif(investor_id, '') AS investor_id, nullif(name, '') AS name,
       year, amount_usd, deals
FROM (
    SELECT 'company_funding_top100' AS report, name, total_raised_usd AS amount_usd,
           row_number() OVER (ORDER BY total_raised_usd DESC NULLS LAST, entity_id) AS position
    FROM $company_funding
    QUALIFY position <= 100
    UNION ALL BY NAME
    SELECT 'top_investors_top100' AS report, investor_id, investor_name AS name, deals,
           row_number() OVER (ORDER BY deals DESC, investor_id NULLS LAST) AS position
    FROM $investor_deals
    QUALIFY position <= 100
    UNION ALL BY NAME
    SELECT 'raised_by_year' AS report, year, raised_usd AS amount_usd,
           row_number() OVER (ORDER BY year NULLS LAST) AS position
    FROM $raised_by_year
)
