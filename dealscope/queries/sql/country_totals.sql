SELECT country_code, sum(total_raised_usd)::DECIMAL(34, 4) AS total_raised_usd,
       (row_number() OVER (ORDER BY sum(total_raised_usd) DESC NULLS LAST, country_code NULLS LAST))::INT AS total_rank
FROM $company_funding
GROUP BY country_code
