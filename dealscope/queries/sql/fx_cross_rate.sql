WITH quotes AS (SELECT * FROM $carried_values WHERE regexp_full_match(metric, 'fx_rate_usd_(kzt|eur|rub|gbp|cny)'))
SELECT right(quotes.metric, 3) AS currency, job, instance, labels, t,
       quotes.value AS usd_rate, quotes.value / euro.value AS cross_rate
FROM quotes
LEFT JOIN (SELECT * FROM quotes WHERE metric = 'fx_rate_usd_eur') euro USING (job, instance, labels, t)
