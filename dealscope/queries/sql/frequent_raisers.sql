SELECT name, count(*) AS rounds_cnt, sum(raised_amount_usd)::DECIMAL(34, 4) AS total_raised_usd
FROM $rounds_by_entity_number
GROUP BY ALL
HAVING rounds_cnt > 5
ORDER BY total_raised_usd DESC NULLS LAST, name NULLS LAST
LIMIT 20
