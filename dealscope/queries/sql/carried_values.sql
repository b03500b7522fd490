SELECT metric, job, instance, labels, datname, make_timestamp(step) AS t, arg_max(value, micros) AS value
FROM (SELECT *, (micros // 15000000 + unnest(range(21))) * 15000000 AS step FROM $distinct_samples)
WHERE micros <= step AND micros > step - 300000000
GROUP BY ALL
