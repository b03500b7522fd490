SELECT t, count(*) AS n_series, avg(value) AS value
FROM $carried_values
WHERE starts_with(metric, 'fx_rate_usd_')
GROUP BY t
