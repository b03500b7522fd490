SELECT instance, t, 100 - 100 * avg(value) AS value
FROM $window_rates
WHERE metric = 'node_cpu_seconds_total' AND mode = 'idle'
GROUP BY ALL
