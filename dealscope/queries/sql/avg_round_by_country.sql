SELECT country_code, count(*) AS rounds_cnt, avg(raised_amount_usd) AS avg_raised_usd
FROM $rounds_by_entity_number
GROUP BY ALL
ORDER BY avg_raised_usd DESC NULLS LAST, country_code NULLS LAST
LIMIT 20
