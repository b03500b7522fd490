SELECT funding_round_type, count(*) AS rounds_cnt, sum(usd)::DECIMAL(34, 4) AS total_usd,
       avg(usd) AS avg_usd, min(usd) AS min_usd, max(usd) AS max_usd,
       (row_number() OVER (ORDER BY sum(usd) DESC NULLS LAST, funding_round_type NULLS LAST))::INT AS total_rank
FROM (SELECT funding_round_type, raised_amount_usd AS usd FROM funding_rounds)
GROUP BY funding_round_type
