SELECT investor_id, year(funded_at)::INT AS year, count(*) AS deals
FROM $normalised_investments
JOIN funding_rounds USING (funding_round_id)
GROUP BY ALL
