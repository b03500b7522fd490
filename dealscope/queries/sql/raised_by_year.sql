SELECT year(funded_at)::INT AS year, sum(raised_amount_usd)::DECIMAL(34, 4) AS raised_usd
FROM funding_rounds
GROUP BY ALL
