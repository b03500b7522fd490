SELECT company.id AS entity_id, any_value(name) AS name, any_value(country_code) AS country_code,
       sum(raised_amount_usd)::DECIMAL(34, 4) AS total_raised_usd, count(*) AS rounds_count,
       max(funded_at) AS last_round_at
FROM (SELECT *, lower(replace(trim(id, ' '), chr(160), '')) AS cleaned FROM venture_objects) company
JOIN (SELECT *, lower(replace(trim(object_id, ' '), chr(160), '')) AS cleaned FROM funding_rounds) USING (cleaned)
GROUP BY company.id
