SELECT right(metric, 3) AS currency, job, instance, labels, t, value
FROM $window_rates
WHERE seconds = 600 AND regexp_full_match(metric, 'fx_rate_usd_(kzt|eur|rub|gbp|cny)')
