SELECT if(entity_type <> '', entity_type, 'Unknown') AS investor_type, count(*) AS deals,
       (floor(1000 * count(*) / sum(count(*)) OVER () + 0.5) / 10)::DECIMAL(4, 1) AS share_pct
FROM $deals_of_stored_investors
GROUP BY investor_type
