SELECT year(funded_at)::INT AS year, count(*) AS rounds_cnt,
       avg(usd) AS avg_raised_usd, min(usd) AS min_raised_usd, max(usd) AS max_raised_usd
FROM (SELECT funded_at, raised_amount_usd AS usd FROM funding_rounds)
GROUP BY ALL
