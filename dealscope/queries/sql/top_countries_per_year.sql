SELECT year, country, count(*) AS deals, sum(raised_amount_usd)::DECIMAL(34, 4) AS raised_usd,
       avg(raised_amount_usd) AS avg_raised
FROM (SELECT *, year(funded_at)::INT AS year FROM $rounds_by_either_key)
WHERE year >= 2005 AND raised_amount_usd > 0
GROUP BY year, country
QUALIFY row_number() OVER (PARTITION BY year ORDER BY raised_usd DESC, country) <= 10
