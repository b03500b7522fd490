SELECT country, sum(raised_amount_usd)::DECIMAL(34, 4) AS raised_usd
FROM $rounds_by_either_key
JOIN investments USING (funding_round_id)
WHERE year(funded_at) BETWEEN 2005 AND 2015
GROUP BY ALL
ORDER BY raised_usd DESC NULLS FIRST, country
LIMIT 10
