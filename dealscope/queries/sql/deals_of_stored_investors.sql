SELECT backer.id AS investor_id, if(name <> '', name, backer.id) AS investor, entity_type,
       year(funded_at)::INT AS year, raised_amount_usd
FROM investments
JOIN funding_rounds USING (funding_round_id)
JOIN venture_objects backer ON backer.id = investor_object_id
